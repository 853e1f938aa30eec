WITH held AS (
    SELECT
        cliente_id,
        status,
        premio_anual,
        (
            SELECT sum(valor_pago) FROM (SELECT DISTINCT * FROM sinistros) AS claim
            WHERE claim.apolice_id = policy.apolice_id AND claim.status = 'Pago'
        ) AS paid,
        (
            SELECT DATE '2024-02-01' - max(data_vencimento) FROM pagamentos
            WHERE pagamentos.apolice_id = policy.apolice_id
        ) AS days
    FROM (SELECT DISTINCT * FROM apolices) AS policy
),
valued AS (
    SELECT
        cliente_id,
        score_risco,
        coalesce(sum(premio_anual) FILTER (status IN ('Ativa', 'Vencida')), 0) AS worth,
        sum(paid) AS paid,
        sum(premio_anual) FILTER (status = 'Ativa' AND days > 60) AS at_risk
    FROM clientes JOIN held USING (cliente_id)
    GROUP BY cliente_id, score_risco
    HAVING bool_or(status IN ('Ativa', 'Vencida'))
),
placed AS (
    SELECT
        *,
        ntile(4) OVER (ORDER BY score_risco DESC NULLS LAST, cliente_id) AS quartil_risco,
        ntile(4) OVER (ORDER BY worth DESC, cliente_id) AS quartil_valor
    FROM valued
)
SELECT
    quartil_risco,
    quartil_valor,
    count(*) AS total_clientes,
    sum(worth)::DOUBLE AS ltv_total,
    coalesce(sum(paid), 0)::DOUBLE AS total_pago,
    coalesce(sum(at_risk), 0)::DOUBLE AS premio_em_risco
FROM placed
GROUP BY ALL
