WITH placed AS (
    SELECT apolice_id, ramo, estado, segmento, status, premio_anual
    FROM (SELECT DISTINCT * FROM apolices) LEFT JOIN clientes USING (cliente_id)
),
entries AS (
    SELECT ramo, estado, segmento, apolice_id, premio_anual FROM placed WHERE status = 'Ativa'
    UNION ALL BY NAME
    SELECT ramo, estado, segmento, sinistro_id, valor_pago
    FROM (SELECT DISTINCT * FROM sinistros WHERE status = 'Pago') JOIN placed USING (apolice_id)
)
SELECT
    grouping(ramo, estado, segmento)::BIGINT AS nivel,
    ramo,
    estado,
    segmento,
    count(apolice_id) AS total_apolices,
    coalesce(sum(premio_anual), 0)::DOUBLE AS total_premios,
    count(sinistro_id) AS total_sinistros,
    coalesce(sum(valor_pago), 0)::DOUBLE AS total_pago,
    100 * coalesce(sum(valor_pago), 0) / nullif(sum(premio_anual), 0) AS sinistralidade_pct,
    sinistralidade_pct < 60 AS saudavel
FROM entries
GROUP BY CUBE (ramo, estado, segmento)
HAVING total_apolices > 0
