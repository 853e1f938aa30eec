WITH RECURSIVE moves AS (
    SELECT
        ramo,
        lag(status) OVER (PARTITION BY apolice_id ORDER BY data_vencimento, pagamento_id)
            AS status_de,
        status AS status_para,
        pagamento_id
    FROM (SELECT DISTINCT * FROM pagamentos)
    JOIN (SELECT DISTINCT apolice_id, ramo FROM apolices) USING (apolice_id)
    WHERE status IN ('Pago', 'Atrasado', 'Inadimplente') AND data_vencimento IS NOT NULL
    QUALIFY status_de IS NOT NULL
),
grid AS (
    SELECT *, unnest(['Pago', 'Atrasado', 'Inadimplente']) AS status_para
    FROM (
        SELECT DISTINCT ramo, unnest(['Pago', 'Atrasado', 'Inadimplente']) AS status_de FROM moves
    )
),
rates AS (
    SELECT
        ramo,
        status_de,
        status_para,
        count(pagamento_id) AS transicoes,
        coalesce(
            transicoes / nullif(sum(transicoes) OVER (PARTITION BY ramo, status_de), 0),
            (status_de = status_para)::DOUBLE
        ) AS probabilidade
    FROM (FROM moves UNION ALL BY NAME FROM grid)
    GROUP BY ramo, status_de, status_para
),
outlook AS (
    SELECT ramo, status_de, status_para, probabilidade AS chance, 1 AS steps FROM rates
    UNION ALL
    SELECT
        outlook.ramo, outlook.status_de, rates.status_para, sum(chance * probabilidade), steps + 1
    FROM outlook
    JOIN rates
        ON rates.ramo IS NOT DISTINCT FROM outlook.ramo AND rates.status_de = outlook.status_para
    WHERE steps < 12
    GROUP BY ALL
)
SELECT rates.*, chance AS probabilidade_12
FROM rates
JOIN outlook
    ON outlook.ramo IS NOT DISTINCT FROM rates.ramo
    AND outlook.status_de = rates.status_de
    AND outlook.status_para = rates.status_para
WHERE steps = 12
