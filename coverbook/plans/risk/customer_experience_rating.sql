WITH spans AS (
    SELECT DISTINCT apolice_id, cliente_id, ramo, data_inicio,
                    least(data_fim, DATE '2024-02-01') AS stop
    FROM apolices
    WHERE status IN ('Ativa', 'Vencida') AND cliente_id IS NOT NULL
        AND data_inicio < data_fim AND data_inicio < DATE '2024-02-01'
),
records AS (
    SELECT cliente_id, ramo, sum(stop - data_inicio) / 365 AS e, sum(claims)::BIGINT AS n
    FROM spans, LATERAL (
        SELECT count(DISTINCT sinistro_id) AS claims FROM sinistros
        WHERE apolice_id = spans.apolice_id
            AND data_ocorrencia >= data_inicio AND data_ocorrencia < stop
    )
    GROUP BY ALL
),
means AS (
    SELECT *, sum(n) OVER line / sum(e) OVER line AS m
    FROM records
    WINDOW line AS (PARTITION BY ramo)
),
rated AS (
    SELECT
        *,
        count(*) OVER line AS k,
        (sum(e * (n / e - m) ** 2) OVER line - (k - 1) * m)
            / (sum(e) OVER line - sum(e * e) OVER line / sum(e) OVER line) AS a,
        if(k > 1 AND a >= 1e-9, e / (e + m / a), 0) AS z
    FROM means
    WINDOW line AS (PARTITION BY ramo)
)
SELECT
    cliente_id,
    ramo,
    e AS exposicao,
    n AS qtd_sinistros,
    z AS credibilidade,
    z * n / e + (1 - z) * m AS frequencia_esperada,
    if(m = 0, 1, frequencia_esperada / m) AS fator
FROM rated
