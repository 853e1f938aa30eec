WITH RECURSIVE terms AS (
    SELECT DISTINCT * FROM apolices
    WHERE cliente_id IS NOT NULL AND ramo IS NOT NULL AND data_inicio < data_fim
),
linked AS (
    SELECT
        term.apolice_id,
        term.data_inicio,
        coalesce(term.premio_anual, 0)::DECIMAL(38, 2) AS premium,
        first(earlier.apolice_id ORDER BY earlier.data_fim DESC, earlier.apolice_id) AS predecessor
    FROM terms AS term
    LEFT JOIN terms AS earlier
        ON earlier.cliente_id = term.cliente_id
        AND earlier.ramo = term.ramo
        AND term.data_inicio - earlier.data_fim BETWEEN 0 AND 30
    GROUP BY ALL
),
chains (apolice_id, apolice_anterior_id, apolice_origem_id, renovacoes, inicio_origem, so_far) AS (
    SELECT apolice_id, predecessor, apolice_id, 0::BIGINT, data_inicio, premium
    FROM linked
    WHERE predecessor IS NULL
    UNION ALL
    SELECT
        linked.apolice_id, predecessor, apolice_origem_id, renovacoes + 1, inicio_origem,
        so_far + premium
    FROM chains JOIN linked ON predecessor = chains.apolice_id
)
SELECT * EXCLUDE (so_far), so_far::DOUBLE AS premio_acumulado FROM chains
