SELECT
    estado,
    data_ocorrencia,
    count(*) AS qtd_sinistros,
    coalesce(sum(valor_reclamado), 0)::DOUBLE AS total_reclamado,
    coalesce(sum(count(*)) OVER weeks_before, 0) / 28 AS media_28d,
    qtd_sinistros >= 5 AND qtd_sinistros > 4 * media_28d AS pico
FROM (SELECT DISTINCT * FROM sinistros)
JOIN (SELECT DISTINCT apolice_id, cliente_id FROM apolices) USING (apolice_id)
JOIN clientes USING (cliente_id)
WHERE estado IS NOT NULL AND data_ocorrencia IS NOT NULL
GROUP BY estado, data_ocorrencia
WINDOW weeks_before AS (
    PARTITION BY estado ORDER BY data_ocorrencia
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
