SELECT *
    EXCLUDE (ultimo_pgto, receita_em_risco_acumulada)
    REPLACE (dias_sem_pagamento::INT AS dias_sem_pagamento)
FROM ({{plans/billing/lapse_risk}})
ORDER BY ultimo_pgto, apolice_id
LIMIT 10
