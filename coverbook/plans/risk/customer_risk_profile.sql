SELECT
    *,
    (20000 * pgtos_inadimplentes + total_pagamentos) // nullif(2 * total_pagamentos, 0) / 100
        AS taxa_inadimplencia_pct
FROM (
    SELECT clientes.* EXCLUDE (data_cadastro), coalesce(COLUMNS('^(qtd|pgtos|total)_'), 0)
    FROM clientes
    LEFT JOIN ({{plans/risk/claims_by_customer}}) USING (cliente_id)
    LEFT JOIN ({{plans/risk/defaults_by_customer}}) USING (cliente_id)
)
