WITH events AS (
    SELECT DISTINCT apolice_id, cliente_id, ramo, premio_anual, status, false AS deleted
    FROM apolices
    UNION ALL BY NAME
    SELECT
        apolice_id, cliente_id, ramo, premio_anual, status, operacao = 'D' AS deleted, alterado_em
    FROM apolices_movimentos
    QUALIFY row_number() OVER (PARTITION BY apolice_id, alterado_em ORDER BY movimento_id DESC) = 1
),
turns AS (
    FROM events
    WINDOW in_time AS (PARTITION BY apolice_id ORDER BY alterado_em NULLS FIRST)
    QUALIFY deleted
        OR lag(deleted, 1, true) OVER in_time
        OR cliente_id IS DISTINCT FROM lag(cliente_id) OVER in_time
        OR ramo IS DISTINCT FROM lag(ramo) OVER in_time
        OR premio_anual IS DISTINCT FROM lag(premio_anual) OVER in_time
        OR status IS DISTINCT FROM lag(status) OVER in_time
)
SELECT
    apolice_id,
    count(*) FILTER (NOT deleted) OVER in_time AS versao,
    cliente_id,
    ramo,
    premio_anual::DOUBLE AS premio_anual,
    status,
    alterado_em AS valido_de,
    lead(alterado_em) OVER in_time AS valido_ate,
    valido_ate IS NULL AS atual
FROM turns
WINDOW in_time AS (PARTITION BY apolice_id ORDER BY alterado_em NULLS FIRST)
QUALIFY NOT deleted
