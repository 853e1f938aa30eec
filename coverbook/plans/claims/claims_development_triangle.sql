WITH settled AS (
    SELECT
        ramo,
        date_trunc('quarter', data_ocorrencia)::DATE AS trimestre,
        date_diff('quarter', trimestre, data_ocorrencia + dias_resolucao::INT) AS step,
        valor_pago
    FROM (SELECT DISTINCT * FROM sinistros WHERE status = 'Pago')
    JOIN (SELECT DISTINCT apolice_id, ramo FROM apolices) USING (apolice_id)
    WHERE dias_resolucao BETWEEN 0 AND DATE '2023-12-31' - data_ocorrencia
),
grid AS (
    SELECT *, unnest(generate_series(0, date_diff('quarter', trimestre, DATE '2023-10-01'))) AS step
    FROM (SELECT DISTINCT ramo, trimestre FROM settled)
),
cells AS (
    SELECT
        ramo,
        trimestre,
        step,
        coalesce(sum(valor_pago), 0) AS paid,
        sum(paid) OVER along AS so_far,
        sum(paid) OVER (along ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS step_before
    FROM (FROM settled UNION ALL BY NAME FROM grid)
    GROUP BY ramo, trimestre, step
    WINDOW along AS (PARTITION BY ramo, trimestre ORDER BY step)
)
SELECT
    ramo,
    trimestre,
    step AS desenvolvimento,
    paid::DOUBLE AS valor_pago,
    so_far::DOUBLE AS valor_acumulado,
    sum(so_far) OVER down / nullif(sum(step_before) OVER down, 0) AS fator
FROM cells
WINDOW down AS (PARTITION BY ramo, step)
