WITH gaps AS (
    SELECT *, data_ocorrencia - lag(data_ocorrencia) OVER in_time AS gap
    FROM (SELECT DISTINCT * FROM sinistros)
    WHERE apolice_id IS NOT NULL AND data_ocorrencia IS NOT NULL
    WINDOW in_time AS (PARTITION BY apolice_id ORDER BY data_ocorrencia)
),
bursts AS (
    SELECT
        *,
        count(*) FILTER (gap > 30) OVER (PARTITION BY apolice_id ORDER BY data_ocorrencia) AS burst
    FROM gaps
)
SELECT
    apolice_id,
    min(data_ocorrencia) AS inicio,
    max(data_ocorrencia) AS fim,
    count(*) AS qtd_sinistros,
    coalesce(sum(valor_reclamado), 0)::DOUBLE AS total_reclamado
FROM bursts
GROUP BY apolice_id, burst
HAVING qtd_sinistros >= 2
