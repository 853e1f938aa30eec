SELECT
    cliente_id,
    count(DISTINCT apolice_id) AS total_apolices,
    sum(premio_anual)::DOUBLE AS receita_total,
    min(data_inicio) AS primeira_apolice,
    max(data_inicio) AS ultima_apolice
FROM apolices
WHERE status IN ('Ativa', 'Vencida')
GROUP BY ALL
