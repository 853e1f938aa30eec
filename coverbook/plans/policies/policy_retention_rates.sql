WITH terms AS (
    SELECT DISTINCT * FROM apolices
    WHERE cliente_id IS NOT NULL AND ramo IS NOT NULL AND data_inicio < data_fim
),
predecessors AS (
    SELECT first(earlier.apolice_id ORDER BY earlier.data_fim DESC, earlier.apolice_id)
    FROM terms AS later JOIN terms AS earlier USING (cliente_id, ramo)
    WHERE later.data_inicio - earlier.data_fim BETWEEN 0 AND 30
    GROUP BY later.apolice_id
),
judged AS (
    SELECT *, apolice_id IN (FROM predecessors) AS retained
    FROM terms
    WHERE DATE '2024-02-01' - data_fim > 30
)
SELECT
    ramo,
    date_trunc('quarter', data_fim)::DATE AS trimestre,
    count(*) AS apolices_encerradas,
    count(*) FILTER (retained) AS apolices_retidas,
    coalesce(sum(premio_anual), 0)::DOUBLE AS premio_encerrado,
    coalesce(sum(premio_anual) FILTER (retained), 0)::DOUBLE AS premio_retido,
    100 * apolices_retidas / apolices_encerradas AS retencao_pct
FROM judged
GROUP BY ramo, trimestre
