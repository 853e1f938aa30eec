WITH sorted AS (
    SELECT
        ramo,
        causa,
        count(*) AS qtd_decididos,
        100 * count(*) FILTER (status = 'Negado') / count(*) AS taxa_negacao_pct,
        list_sort(list(valor_pago) FILTER (status = 'Pago' AND valor_pago IS NOT NULL)) AS paid,
        list_sort(list(dias_resolucao) FILTER (dias_resolucao IS NOT NULL)) AS days
    FROM (SELECT DISTINCT * FROM sinistros WHERE status IN ('Pago', 'Negado'))
    JOIN (SELECT DISTINCT apolice_id, ramo FROM apolices) USING (apolice_id)
    GROUP BY ramo, causa
)
SELECT
    * EXCLUDE (paid, days),
    paid[(50 * len(paid) + 99) // 100]::DOUBLE AS pago_p50,
    paid[(90 * len(paid) + 99) // 100]::DOUBLE AS pago_p90,
    paid[(99 * len(paid) + 99) // 100]::DOUBLE AS pago_p99,
    days[(50 * len(days) + 99) // 100] AS dias_p50,
    days[(90 * len(days) + 99) // 100] AS dias_p90
FROM sorted
