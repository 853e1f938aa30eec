WITH covering AS (
    SELECT DISTINCT * FROM apolices WHERE status IN ('Ativa', 'Vencida') AND data_inicio < data_fim
),
calendar AS (
    SELECT
        ramo,
        unnest(generate_series(DATE '2019-01-01', DATE '2024-01-31', INTERVAL 1 DAY))::DATE AS dia
    FROM (SELECT DISTINCT ramo FROM covering)
)
SELECT
    calendar.ramo,
    dia,
    count(apolice_id) AS total_apolices,
    coalesce(sum(premio_anual), 0)::DOUBLE AS total_premios,
    coalesce(sum(importancia_segurada), 0)::DOUBLE AS total_segurado
FROM calendar
LEFT JOIN covering
    ON calendar.ramo IS NOT DISTINCT FROM covering.ramo AND dia >= data_inicio AND dia < data_fim
GROUP BY ALL
