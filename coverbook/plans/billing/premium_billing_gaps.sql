SELECT
    apolice_id,
    ramo,
    premio_anual::DOUBLE AS premio_anual,
    count(pagamento_id) AS total_pgtos,
    coalesce(sum(valor), 0)::DOUBLE AS valor_cobrado,
    (coalesce(sum(valor), 0) - term.premio_anual)::DOUBLE AS diferenca
FROM (
    SELECT DISTINCT * FROM apolices
    WHERE status IN ('Ativa', 'Vencida')
        AND data_fim = data_inicio + INTERVAL 1 YEAR
        AND data_fim <= DATE '2024-02-01'
) AS term
LEFT JOIN (SELECT DISTINCT * RENAME (apolice_id AS billed_to) FROM pagamentos)
    ON billed_to = apolice_id AND data_vencimento >= data_inicio AND data_vencimento < data_fim
GROUP BY apolice_id, ramo, term.premio_anual
HAVING 100 * abs(coalesce(sum(valor), 0) - term.premio_anual) > abs(term.premio_anual)
