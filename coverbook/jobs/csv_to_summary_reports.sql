WITH loaded AS MATERIALIZED (SELECT tabela, cells FROM ({{jobs/csv_verdicts}}) WHERE loads),
clientes (cliente_id, nome, estado, segmento, data_cadastro, score_risco) AS (
    SELECT cells[1]::BIGINT, cells[2], cells[3], cells[4], cells[5]::DATE, cells[6]::BIGINT
    FROM (SELECT if(tabela = 'clientes', cells, NULL) AS cells FROM loaded)
    WHERE cells IS NOT NULL
),
apolices (apolice_id, cliente_id, ramo, premio_anual, data_inicio, status) AS (
    SELECT
        cells[1]::BIGINT, cells[2]::BIGINT, cells[3], cells[4]::DECIMAL(18, 2), cells[6]::DATE,
        cells[7]
    FROM (SELECT if(tabela = 'apolices', cells, NULL) AS cells FROM loaded)
    WHERE cells IS NOT NULL
),
sinistros (sinistro_id, apolice_id, data_ocorrencia, status, valor_pago) AS (
    SELECT cells[1]::BIGINT, cells[2]::BIGINT, cells[5]::DATE, cells[6], cells[8]::DECIMAL(18, 2)
    FROM (SELECT if(tabela = 'sinistros', cells, NULL) AS cells FROM loaded)
    WHERE cells IS NOT NULL
),
pagamentos (apolice_id, data_vencimento, status) AS (
    SELECT cells[2]::BIGINT, cells[4]::DATE, cells[5]
    FROM (SELECT if(tabela = 'pagamentos', cells, NULL) AS cells FROM loaded)
    WHERE cells IS NOT NULL
)
{{jobs/loss_ratio_digest}}
UNION ALL
SELECT
    'customer_risk_top', row_number() OVER (ORDER BY rank_risco, cliente_id),
    cliente_id::VARCHAR, rank_risco, total_sinistros_pagos
FROM ({{plans/risk/customer_risk_top}})
UNION ALL
SELECT
    'monthly_claims_recent', row_number() OVER (ORDER BY mes DESC NULLS LAST),
    mes, qtd_sinistros, media_movel_3m
FROM ({{plans/claims/monthly_claims_recent}})
UNION ALL
SELECT
    'lapse_risk_top', row_number() OVER (ORDER BY dias_sem_pagamento DESC, apolice_id),
    apolice_id::VARCHAR, dias_sem_pagamento, premio_anual
FROM ({{plans/billing/lapse_risk_top}})
UNION ALL
SELECT
    'customer_ltv_top', row_number() OVER (ORDER BY ltv_estimado DESC NULLS LAST, cliente_id),
    cliente_id::VARCHAR, total_apolices, ltv_estimado
FROM ({{plans/value/customer_ltv_top}})
