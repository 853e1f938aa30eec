SELECT * FROM ({{plans/value/customer_ltv_all}})
ORDER BY ltv_estimado DESC NULLS LAST, cliente_id
LIMIT 30
