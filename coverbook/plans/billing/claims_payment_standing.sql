WITH due_days AS (
    SELECT
        apolice_id,
        data_vencimento,
        max(pagamento_id) AS latest_id,
        first(status ORDER BY pagamento_id DESC) AS latest_status,
        sum(count(*) FILTER (status = 'Inadimplente')) OVER so_far AS defaults,
        sum(sum(valor) FILTER (status = 'Inadimplente')) OVER so_far AS unpaid
    FROM (SELECT DISTINCT * FROM pagamentos WHERE data_vencimento IS NOT NULL)
    GROUP BY apolice_id, data_vencimento
    WINDOW so_far AS (PARTITION BY apolice_id ORDER BY data_vencimento)
)
SELECT
    sinistro_id,
    claim.apolice_id,
    data_ocorrencia,
    latest_id AS pagamento_id,
    data_vencimento,
    latest_status AS status_pagamento,
    coalesce(defaults, 0)::BIGINT AS pgtos_inadimplentes,
    coalesce(unpaid, 0)::DOUBLE AS valor_inadimplente
FROM (SELECT DISTINCT * FROM sinistros) AS claim
ASOF LEFT JOIN due_days
    ON claim.apolice_id = due_days.apolice_id AND data_ocorrencia >= data_vencimento
