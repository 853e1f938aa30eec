WITH lines AS (
    SELECT
        arquivo,
        fields,
        first(if(texto = '', NULL, fields)) OVER in_file AS names,
        row_number() OVER in_file = 1 AS is_header
    FROM ({{jobs/csv_fields}})
    WINDOW in_file AS (PARTITION BY arquivo ORDER BY numero, linha_id)
),
cells AS (
    SELECT
        arquivo,
        generate_subscripts(names, 1) AS posicao,
        unnest(names) AS coluna,
        nullif(unnest(if(is_header, [], fields)), '') AS field
    FROM lines
    WHERE len(fields) = len(names)
)
SELECT
    arquivo,
    posicao,
    coluna,
    CASE
        WHEN bool_and(regexp_full_match(field, '-?\d{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '-?\d+(\.\d+)?')) THEN 'double'
        WHEN bool_and({{jobs/csv_is_date}}) FILTER (field IS NOT NULL) THEN 'date'
        ELSE 'string'
    END AS tipo,
    count(field) AS valores
FROM cells
GROUP BY arquivo, posicao, coluna
