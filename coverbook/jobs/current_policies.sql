FROM (FROM apolices UNION ALL BY NAME FROM apolices_movimentos)
WINDOW newest_first AS (
    PARTITION BY apolice_id ORDER BY alterado_em DESC NULLS LAST, movimento_id DESC
)
QUALIFY row_number() OVER newest_first = 1 AND operacao IS DISTINCT FROM 'D'
