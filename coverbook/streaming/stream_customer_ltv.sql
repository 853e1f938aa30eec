SELECT
    cliente_id,
    count(*) AS total_apolices,
    sum(premio_anual)::DOUBLE AS ltv_estimado,
    ltv_estimado / total_apolices AS ticket_medio
FROM ({{jobs/current_policies}})
WHERE status IN ('Ativa', 'Vencida') AND cliente_id IS NOT NULL
GROUP BY cliente_id
