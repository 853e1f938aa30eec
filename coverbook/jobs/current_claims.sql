FROM (FROM sinistros UNION ALL BY NAME FROM sinistros_movimentos)
WINDOW newest_first AS (
    PARTITION BY sinistro_id ORDER BY alterado_em DESC NULLS LAST, movimento_id DESC
)
QUALIFY row_number() OVER newest_first = 1
