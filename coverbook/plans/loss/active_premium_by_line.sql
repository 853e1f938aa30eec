SELECT
    ramo, count(DISTINCT apolice_id) AS total_apolices, sum(premio_anual)::DOUBLE AS total_premios
FROM apolices
WHERE status = 'Ativa'
GROUP BY ALL
