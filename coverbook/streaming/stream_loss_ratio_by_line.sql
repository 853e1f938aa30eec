WITH paid AS (
    SELECT apolice_id, count(*) AS claims, sum(valor_pago) AS amount
    FROM ({{jobs/current_claims}})
    WHERE status = 'Pago'
    GROUP BY ALL
)
SELECT
    ramo,
    coalesce(sum(premio_anual) FILTER (status = 'Ativa'), 0)::DOUBLE AS total_premios,
    coalesce(sum(claims), 0)::BIGINT AS total_sinistros,
    coalesce(sum(amount), 0)::DOUBLE AS total_pago,
    100 * total_pago / nullif(total_premios, 0) AS sinistralidade_pct,
    sinistralidade_pct < 60 AS saudavel
FROM (SELECT DISTINCT * FROM apolices) LEFT JOIN paid USING (apolice_id)
GROUP BY ramo
HAVING bool_or(status = 'Ativa')
