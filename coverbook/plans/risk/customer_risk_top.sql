SELECT
    * EXCLUDE (total_pagamentos, taxa_inadimplencia_pct),
    rank() OVER by_risk AS rank_risco,
    ntile(4) OVER without_ties AS quartil_risco
FROM ({{plans/risk/customer_risk_profile}})
WINDOW
    by_risk AS (ORDER BY score_risco DESC NULLS LAST, qtd_sinistros DESC),
    without_ties AS (ORDER BY score_risco DESC NULLS LAST, qtd_sinistros DESC, cliente_id)
ORDER BY rank_risco, cliente_id
LIMIT 10
