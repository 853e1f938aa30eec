WITH holders AS (
    SELECT cliente_id, sum(valor_pago) AS paid
    FROM (SELECT DISTINCT * FROM sinistros WHERE status = 'Pago')
    JOIN (SELECT DISTINCT apolice_id, cliente_id FROM apolices) USING (apolice_id)
    WHERE cliente_id IS NOT NULL
    GROUP BY cliente_id
    HAVING paid > 0
)
SELECT
    cliente_id,
    paid::DOUBLE AS total_pago,
    row_number() OVER largest_first AS posicao,
    (sum(paid) OVER largest_first)::DOUBLE AS pago_acumulado,
    100 * sum(paid) OVER largest_first / sum(paid) OVER () AS participacao_acumulada_pct,
    5 * (sum(paid) OVER largest_first - paid) < 4 * sum(paid) OVER () AS nucleo_80
FROM holders
WINDOW largest_first AS (ORDER BY paid DESC, cliente_id)
