WITH keyed (tabela, id, no_parent, orphan, childless) AS (
    SELECT
        'clientes', cliente_id, false, false,
        cliente_id NOT IN (SELECT cliente_id FROM apolices WHERE cliente_id IS NOT NULL)
    FROM clientes
    UNION ALL
    SELECT
        'apolices', apolice_id, cliente_id IS NULL,
        cliente_id NOT IN (SELECT cliente_id FROM clientes),
        apolice_id NOT IN (SELECT apolice_id FROM sinistros WHERE apolice_id IS NOT NULL)
            AND apolice_id NOT IN (SELECT apolice_id FROM pagamentos WHERE apolice_id IS NOT NULL)
    FROM apolices
    UNION ALL
    SELECT
        'sinistros', sinistro_id, apolice_id IS NULL,
        apolice_id NOT IN (SELECT apolice_id FROM apolices), false
    FROM sinistros
    UNION ALL
    SELECT
        'pagamentos', pagamento_id, apolice_id IS NULL,
        apolice_id NOT IN (SELECT apolice_id FROM apolices), false
    FROM pagamentos
)
SELECT
    tabela,
    coalesce(sum(copies), 0)::BIGINT AS linhas,
    count(id) AS ids,
    count(*) FILTER (copies > 1) AS ids_repetidos,
    count(*) FILTER (no_parent) AS pai_nulo,
    count(*) FILTER (orphan AND NOT no_parent) AS orfaos,
    count(*) FILTER (childless) AS sem_filhos
FROM unnest(['clientes', 'apolices', 'sinistros', 'pagamentos']) AS names (tabela)
LEFT JOIN (SELECT *, count(*) AS copies FROM keyed GROUP BY ALL) USING (tabela)
GROUP BY tabela
