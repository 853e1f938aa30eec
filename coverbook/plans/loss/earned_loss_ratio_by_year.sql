WITH covered_days AS (
    SELECT
        apolice_id,
        ramo,
        premio_anual,
        data_inicio + unnest(range(least(data_fim, DATE '2024-02-01') - data_inicio))::INT AS day
    FROM (SELECT DISTINCT * FROM apolices)
    WHERE status IN ('Ativa', 'Vencida') AND data_fim IS NOT NULL
),
daily_losses AS (
    SELECT apolice_id, data_ocorrencia AS day, count(*) AS claims, sum(valor_pago) AS paid
    FROM (SELECT DISTINCT * FROM sinistros WHERE status = 'Pago')
    GROUP BY ALL
)
SELECT
    ramo,
    year(day) AS ano,
    count(*) AS dias_cobertos,
    coalesce(sum(premio_anual), 0) / 365 AS premio_ganho,
    coalesce(sum(claims), 0)::BIGINT AS total_sinistros,
    coalesce(sum(paid), 0)::DOUBLE AS total_pago,
    100 * total_pago / nullif(premio_ganho, 0) AS sinistralidade_pct
FROM covered_days LEFT JOIN daily_losses USING (apolice_id, day)
GROUP BY ramo, ano
