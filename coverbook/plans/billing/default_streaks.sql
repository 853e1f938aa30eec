WITH islands AS (
    SELECT
        *,
        row_number() OVER billed - row_number() OVER alike AS island,
        lead(pagamento_id) OVER billed IS NULL AS is_last
    FROM (SELECT DISTINCT * FROM pagamentos)
    WHERE apolice_id IS NOT NULL AND data_vencimento IS NOT NULL
    WINDOW
        billed AS (PARTITION BY apolice_id ORDER BY data_vencimento, pagamento_id),
        alike AS (PARTITION BY apolice_id, status ORDER BY data_vencimento, pagamento_id)
)
SELECT
    apolice_id,
    first(pagamento_id ORDER BY data_vencimento, pagamento_id) AS primeiro_pagamento_id,
    min(data_vencimento) AS inicio,
    max(data_vencimento) AS fim,
    count(*) AS qtd_pagamentos,
    coalesce(sum(valor), 0)::DOUBLE AS valor_total,
    bool_or(is_last) AS em_curso
FROM islands
WHERE status = 'Inadimplente'
GROUP BY apolice_id, island
HAVING qtd_pagamentos >= 3
