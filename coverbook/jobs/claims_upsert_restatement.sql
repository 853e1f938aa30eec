WITH both_states AS (
    SELECT DISTINCT *, false AS merged FROM sinistros
    UNION ALL BY NAME
    SELECT *, true AS merged FROM ({{jobs/current_claims}})
),
months AS (
    SELECT
        date_trunc('month', data_ocorrencia)::DATE AS mes,
        count(*) FILTER (NOT merged) AS qtd_antes,
        count(*) FILTER (merged) AS qtd_depois,
        coalesce(sum(valor_pago) FILTER (NOT merged), 0) AS paid_before,
        coalesce(sum(valor_pago) FILTER (merged), 0) AS paid_after
    FROM both_states
    WHERE status = 'Pago'
    GROUP BY ALL
)
SELECT
    mes,
    qtd_antes,
    qtd_depois,
    paid_before::DOUBLE AS valor_antes,
    paid_after::DOUBLE AS valor_depois,
    qtd_antes <> qtd_depois OR paid_before <> paid_after AS revisado,
    (sum(paid_after) OVER (PARTITION BY year(mes) ORDER BY mes))::DOUBLE AS acumulado_ano
FROM months
