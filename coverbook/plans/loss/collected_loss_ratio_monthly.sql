WITH cash AS (
    SELECT DISTINCT pagamento_id, apolice_id, data_vencimento AS day, valor
    FROM pagamentos WHERE status = 'Pago'
    UNION ALL BY NAME
    SELECT DISTINCT sinistro_id, apolice_id, data_ocorrencia AS day, valor_pago
    FROM sinistros WHERE status = 'Pago'
),
months AS (
    SELECT
        ramo,
        date_trunc('month', day)::DATE AS mes,
        coalesce(sum(valor), 0) AS received,
        coalesce(sum(valor_pago), 0) AS paid
    FROM cash JOIN (SELECT DISTINCT apolice_id, ramo FROM apolices) USING (apolice_id)
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT
    ramo,
    mes,
    received::DOUBLE AS premio_recebido,
    paid::DOUBLE AS total_pago,
    (sum(received) OVER past_year)::DOUBLE AS premio_12m,
    (sum(paid) OVER past_year)::DOUBLE AS pago_12m,
    100 * total_pago / nullif(premio_recebido, 0) AS sinistralidade_pct,
    100 * pago_12m / nullif(premio_12m, 0) AS sinistralidade_12m_pct
FROM months
WINDOW past_year AS (PARTITION BY ramo ORDER BY mes RANGE INTERVAL 11 MONTH PRECEDING)
