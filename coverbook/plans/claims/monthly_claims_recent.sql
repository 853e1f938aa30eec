SELECT * EXCLUDE (acumulado_ano) REPLACE (left(mes::VARCHAR, 7) AS mes)
FROM ({{plans/claims/monthly_claims_trend}})
ORDER BY mes DESC NULLS LAST
LIMIT 12
