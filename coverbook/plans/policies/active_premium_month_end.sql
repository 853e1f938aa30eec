WITH views AS (
    SELECT
        last_day(make_date(2024, month, 1)) AS data_base,
        unnest(['efetiva', 'conhecida']) AS visao
    FROM generate_series(2, 7) AS months (month)
),
states AS (
    SELECT data_base, visao, ramo, premio_anual, status, operacao
    FROM views
    JOIN (FROM apolices UNION ALL BY NAME FROM apolices_movimentos)
        ON alterado_em IS NULL
        OR alterado_em::DATE <= data_base AND (visao = 'efetiva' OR recebido_em::DATE <= data_base)
    QUALIFY row_number() OVER (
        PARTITION BY data_base, visao, apolice_id
        ORDER BY alterado_em DESC NULLS LAST, movimento_id DESC
    ) = 1
)
SELECT
    data_base,
    visao,
    ramo,
    count(*) AS total_apolices,
    coalesce(sum(premio_anual), 0)::DOUBLE AS total_premios
FROM states
WHERE status = 'Ativa' AND operacao IS DISTINCT FROM 'D'
GROUP BY ALL
