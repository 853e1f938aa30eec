WITH steps AS (
    SELECT
        *, lag(status) OVER (PARTITION BY sinistro_id ORDER BY alterado_em, movimento_id) AS before
    FROM (SELECT DISTINCT * FROM sinistros_movimentos)
)
SELECT
    sinistro_id,
    last(status ORDER BY alterado_em, movimento_id) AS status,
    last(valor_pago ORDER BY alterado_em, movimento_id)::DOUBLE AS valor_pago,
    max(alterado_em) AS alterado_em,
    count(*) AS qtd_movimentos,
    min(alterado_em) FILTER (status IN ('Pago', 'Negado')) AS primeira_decisao,
    count(*) FILTER (status IN ('Em análise', 'Em recurso') AND before IN ('Pago', 'Negado'))
        AS reaberturas,
    count(*) FILTER (recebido_em > alterado_em + INTERVAL 24 HOUR) AS movimentos_atrasados
FROM steps
GROUP BY sinistro_id
