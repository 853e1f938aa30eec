WITH cells AS (
    SELECT 'clientes' AS tabela, coluna, nullif(cell, '') AS cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clientes) UNPIVOT INCLUDE NULLS (cell FOR coluna IN (*))
    UNION ALL
    SELECT 'apolices', coluna, nullif(cell, '')
    FROM (SELECT COLUMNS(*)::VARCHAR FROM apolices) UNPIVOT INCLUDE NULLS (cell FOR coluna IN (*))
    UNION ALL
    SELECT 'sinistros', coluna, nullif(cell, '')
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sinistros) UNPIVOT INCLUDE NULLS (cell FOR coluna IN (*))
    UNION ALL
    SELECT 'pagamentos', coluna, nullif(cell, '')
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pagamentos) UNPIVOT INCLUDE NULLS (cell FOR coluna IN (*))
),
layout (tabela, coluna, kind) AS (
    SELECT 'clientes', column_name, column_type FROM (DESCRIBE clientes)
    UNION ALL SELECT 'apolices', column_name, column_type FROM (DESCRIBE apolices)
    UNION ALL SELECT 'sinistros', column_name, column_type FROM (DESCRIBE sinistros)
    UNION ALL SELECT 'pagamentos', column_name, column_type FROM (DESCRIBE pagamentos)
)
SELECT
    tabela,
    coluna,
    count(cells.coluna) AS linhas,
    linhas - count(cell) AS nulos,
    count(DISTINCT cell) AS distintos,
    if(kind = 'VARCHAR', coalesce(sum(length(cell)), 0), NULL)::BIGINT AS caracteres,
    if(kind LIKE 'DECIMAL%', coalesce(sum(try_cast(cell AS DECIMAL(18, 2))), 0), NULL)::DOUBLE
        AS soma
FROM layout LEFT JOIN cells USING (tabela, coluna)
GROUP BY tabela, coluna, kind
