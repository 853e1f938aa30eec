{{jobs/loss_ratio_digest}}
UNION ALL
SELECT
    'customer_risk_ranking', row_number() OVER (ORDER BY rank_risco_geral, cliente_id),
    cliente_id::VARCHAR, rank_risco_geral, taxa_inadimplencia_pct
FROM ({{plans/risk/customer_risk_ranking}})
UNION ALL
SELECT
    'monthly_claims_trend', row_number() OVER (ORDER BY mes NULLS LAST),
    mes::VARCHAR, qtd_sinistros, acumulado_ano
FROM ({{plans/claims/monthly_claims_trend}})
UNION ALL
SELECT
    'lapse_risk',
    row_number() OVER (
        ORDER BY ultimo_pgto, apolice_id, receita_em_risco_acumulada * sign(premio_anual)
    ),
    apolice_id::VARCHAR, dias_sem_pagamento, receita_em_risco_acumulada
FROM ({{plans/billing/lapse_risk}})
UNION ALL
SELECT
    'customer_ltv', row_number() OVER (ORDER BY ltv_estimado DESC NULLS LAST, cliente_id),
    cliente_id::VARCHAR, total_apolices, desvio_da_media
FROM ({{plans/value/customer_ltv}})
