WITH ranges (tabela, coluna, low, high) AS (
    VALUES
        ('apolices', 'premio_anual', 500, 15000),
        ('apolices', 'importancia_segurada', 10000, 800000),
        ('sinistros', 'valor_reclamado', 500, 200000),
        ('sinistros', 'dias_resolucao', 1, 365),
        ('pagamentos', 'valor', 50, 1500)
),
amounts (coluna, amount) AS (
    SELECT 'premio_anual', premio_anual FROM apolices
    UNION ALL SELECT 'importancia_segurada', importancia_segurada FROM apolices
    UNION ALL SELECT 'valor_reclamado', valor_reclamado FROM sinistros
    UNION ALL SELECT 'dias_resolucao', dias_resolucao FROM sinistros
    UNION ALL SELECT 'valor', valor FROM pagamentos
)
SELECT
    tabela,
    coluna,
    count(amount) AS valores,
    count(*) FILTER (amount < low) AS abaixo,
    count(*) FILTER (amount > high) AS acima,
    coalesce(sum(amount), 0)::DOUBLE AS soma_original,
    coalesce(sum(least(greatest(amount, low), high)) FILTER (amount IS NOT NULL), 0)::DOUBLE
        AS soma_limitada
FROM ranges LEFT JOIN amounts USING (coluna)
GROUP BY tabela, coluna
