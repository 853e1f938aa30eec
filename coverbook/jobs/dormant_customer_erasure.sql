WITH holders AS (SELECT DISTINCT apolice_id, cliente_id FROM apolices),
owned (tabela, registro_id, cliente_id, day, closed) AS (
    SELECT 'clientes', cliente_id, cliente_id, data_cadastro, true FROM clientes
    UNION ALL
    SELECT 'apolices', apolice_id, cliente_id, greatest(data_inicio, data_fim),
           status IN ('Cancelada', 'Vencida')
    FROM apolices
    UNION ALL
    SELECT 'sinistros', sinistro_id, cliente_id, data_ocorrencia, status IN ('Pago', 'Negado')
    FROM sinistros JOIN holders USING (apolice_id)
    UNION ALL
    SELECT 'pagamentos', pagamento_id, cliente_id, data_vencimento, true
    FROM pagamentos JOIN holders USING (apolice_id)
),
dormant AS (
    SELECT cliente_id, max(day) AS ultima_atividade
    FROM owned SEMI JOIN clientes USING (cliente_id)
    GROUP BY cliente_id
    HAVING ultima_atividade < DATE '2022-02-01' AND bool_and(closed IS TRUE)
)
SELECT tabela, registro_id, cliente_id, ultima_atividade, count(*) AS linhas
FROM owned JOIN dormant USING (cliente_id)
GROUP BY ALL
