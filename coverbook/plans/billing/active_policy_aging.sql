SELECT *, DATE '2024-02-01' - ultimo_pgto AS dias_sem_pagamento
FROM (
    SELECT apolice_id, cliente_id, ramo, premio_anual::DOUBLE AS premio_anual, status
    FROM apolices
    WHERE status = 'Ativa'
)
LEFT JOIN ({{plans/billing/payment_summary_by_policy}}) USING (apolice_id)
