SELECT
    * EXCLUDE (status, total_pgtos, pgtos_inadimplentes),
    pgtos_inadimplentes,
    {{plans/billing/lapse_band}} AS risco_lapso,
    (sum(premio_anual::DECIMAL(38, 2)) OVER stalest_first)::DOUBLE AS receita_em_risco_acumulada
FROM ({{plans/billing/active_policy_aging}})
WHERE risco_lapso <> 'Normal'
WINDOW stalest_first AS (
    PARTITION BY ramo ORDER BY ultimo_pgto, apolice_id ROWS UNBOUNDED PRECEDING
)
ORDER BY ultimo_pgto, apolice_id, receita_em_risco_acumulada * sign(premio_anual)
