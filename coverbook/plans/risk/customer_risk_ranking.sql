SELECT * FROM ({{plans/risk/customer_risk_ranking_all}})
ORDER BY rank_risco_geral, cliente_id
LIMIT 20
