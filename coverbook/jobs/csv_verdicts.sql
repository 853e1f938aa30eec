-- Every data line of the four tables, with its values and whether it loads. A layout has one
-- letter per column: integer, text, money or date.
SELECT
    tabela,
    arquivo,
    texto,
    [nullif(field, '') FOR field IN fields] AS cells,
    coalesce(
        len(fields) = len(layout) AND fields[1] <> '' AND list_bool_and([
            field = '' OR CASE layout[place]
                WHEN 'i' THEN regexp_full_match(field, '-?\d{1,18}')
                WHEN 'm' THEN regexp_full_match(field, '-?\d{1,16}(\.\d\d?)?')
                WHEN 'd' THEN {{jobs/csv_is_date}}
                ELSE true
            END
            FOR field, place IN fields
        ]),
        false
    ) AS loads
FROM ({{jobs/csv_fields}})
JOIN (
    VALUES
        ('clientes', 'itttdi'),
        ('apolices', 'iitmmdtd'),
        ('sinistros', 'iitmdtim'),
        ('pagamentos', 'iimdt')
) AS layouts (tabela, layout) USING (tabela)
WHERE numero <> 1
