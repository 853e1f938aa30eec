SELECT
    * EXCLUDE (pgtos_inadimplentes, total_pagamentos),
    rank() OVER by_risk AS rank_risco_geral,
    rank() OVER in_state AS rank_risco_por_estado,
    ntile(4) OVER without_ties AS quartil_risco
FROM ({{plans/risk/customer_risk_profile}})
WINDOW
    by_risk AS (ORDER BY score_risco DESC NULLS LAST, qtd_sinistros DESC),
    in_state AS (PARTITION BY estado ORDER BY score_risco DESC NULLS LAST),
    without_ties AS (ORDER BY score_risco DESC NULLS LAST, qtd_sinistros DESC, cliente_id)
