WITH events AS (
    SELECT apolice_id, sinistro_id FROM sinistros
    UNION BY NAME
    SELECT apolice_id, pagamento_id FROM pagamentos WHERE status = 'Inadimplente'
)
SELECT
    estado,
    row_number() OVER (
        PARTITION BY estado
        ORDER BY score_risco DESC NULLS LAST, count(sinistro_id) DESC, cliente_id
    ) AS posicao,
    cliente_id,
    score_risco,
    count(sinistro_id) AS qtd_sinistros,
    count(pagamento_id) AS pgtos_inadimplentes
FROM clientes
LEFT JOIN (SELECT DISTINCT apolice_id, cliente_id FROM apolices) USING (cliente_id)
LEFT JOIN events USING (apolice_id)
GROUP BY estado, cliente_id, score_risco
QUALIFY posicao <= 10
