WITH placed AS (
    SELECT
        *,
        (receita_total::DECIMAL(36, 2) * 100)::HUGEINT AS cents,
        sum(cents) OVER segment AS segment_cents,
        nullif(count(cents) OVER segment, 0) AS valued,
        cents * valued - segment_cents AS gap,
        rank() OVER (segment ORDER BY cents NULLS LAST) - 1 AS below,
        count(*) OVER segment - 1 AS others
    FROM clientes JOIN ({{plans/value/premium_by_customer}}) USING (cliente_id)
    WINDOW segment AS (PARTITION BY segmento)
)
SELECT
    cliente_id,
    segmento,
    estado,
    total_apolices,
    receita_total AS ltv_estimado,
    (2 * cents + sign(cents) * total_apolices) // (2 * total_apolices) / 100 AS ticket_medio,
    (2 * segment_cents + sign(segment_cents) * valued) // (2 * valued) / 100 AS media_ltv_segmento,
    (2 * gap + sign(gap) * valued) // (2 * valued) / 100 AS desvio_da_media,
    coalesce((2000 * below + others) // nullif(2 * others, 0), 0) / 10 AS percentil_ltv_no_segmento
FROM placed
