WITH policy_fates AS (
    SELECT DISTINCT apolice_id, cliente_id IN (SELECT cliente_id FROM clientes) IS TRUE AS held
    FROM apolices
),
children AS (
    SELECT 'sinistros' AS tabela, sinistro_id AS id, apolice_id, status, valor_pago AS valor,
           ['Pago', 'Em análise', 'Negado', 'Em recurso'] AS labels
    FROM sinistros
    UNION ALL
    SELECT 'pagamentos', pagamento_id, apolice_id, status, valor,
           ['Pago', 'Atrasado', 'Inadimplente']
    FROM pagamentos
),
entries AS (
    SELECT tabela, id, status, valor, labels,
           CASE held WHEN true THEN 'mantida' WHEN false THEN 'cascata' ELSE 'orfa' END AS fate
    FROM children LEFT JOIN policy_fates USING (apolice_id)
    UNION ALL
    SELECT 'apolices', apolice_id, status, premio_anual, ['Ativa', 'Cancelada', 'Vencida'],
           if(held, 'mantida', 'orfa')
    FROM apolices JOIN policy_fates USING (apolice_id)
    UNION ALL
    SELECT 'clientes', cliente_id, NULL, NULL, [], 'mantida' FROM clientes
)
SELECT tabela, destino, repaired AS status, count(*) AS linhas,
       coalesce(sum(valor), 0)::DOUBLE AS valor
FROM (
    SELECT
        tabela,
        valor,
        if(row_number() OVER (PARTITION BY tabela, id) = 1, fate, 'copia') AS destino,
        coalesce([
            label FOR label IN labels
            IF lower(strip_accents(label)) = lower(strip_accents(trim(status, ' ')))
        ][1], status) AS repaired
    FROM entries
)
GROUP BY ALL
