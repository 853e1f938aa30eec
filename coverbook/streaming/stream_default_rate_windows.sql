WITH days AS (
    SELECT
        ramo,
        data_vencimento - unnest(range(28))::INT AS inicio,
        count(*) AS billed,
        count(*) FILTER (status = 'Inadimplente') AS defaults
    FROM (SELECT DISTINCT * FROM pagamentos)
    JOIN (SELECT DISTINCT apolice_id, ramo FROM apolices) USING (apolice_id)
    GROUP BY ramo, data_vencimento
)
SELECT
    ramo,
    inicio,
    inicio + 28 AS fim,
    sum(billed)::BIGINT AS total_pagamentos,
    sum(defaults)::BIGINT AS pgtos_inadimplentes,
    100 * pgtos_inadimplentes / total_pagamentos AS taxa_inadimplencia_pct
FROM days
WHERE isodow(inicio) = 1
GROUP BY ramo, inicio
