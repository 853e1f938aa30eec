WITH followed AS (
    SELECT
        ramo,
        DATE '2024-02-01' - data_ocorrencia AS age,
        if(status <> 'Em análise' AND dias_resolucao <= age, dias_resolucao, NULL) AS decided_after
    FROM (SELECT DISTINCT * FROM sinistros)
    JOIN (SELECT DISTINCT apolice_id, ramo FROM apolices) USING (apolice_id)
    WHERE age >= 0 AND (
        status = 'Em análise' OR status IN ('Pago', 'Negado', 'Em recurso') AND dias_resolucao >= 0
    )
),
steps AS (
    SELECT
        days.ramo,
        dias,
        count(*) AS em_espera,
        count(*) FILTER (decided_after = dias) AS decididos
    FROM (SELECT DISTINCT ramo, decided_after AS dias FROM followed) AS days
    JOIN followed
        ON followed.ramo IS NOT DISTINCT FROM days.ramo AND coalesce(decided_after, age) >= dias
    GROUP BY ALL
)
SELECT *, product(1 - decididos / em_espera) OVER so_far AS parcela_em_aberto
FROM steps
WINDOW so_far AS (PARTITION BY ramo ORDER BY dias)
