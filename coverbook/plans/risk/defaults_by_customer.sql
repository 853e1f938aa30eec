SELECT cliente_id, count(defaulted) AS pgtos_inadimplentes, count(*) AS total_pagamentos
FROM apolices
JOIN (SELECT apolice_id, nullif(status = 'Inadimplente', false) AS defaulted FROM pagamentos)
    USING (apolice_id)
GROUP BY ALL
