WITH holders AS (SELECT DISTINCT apolice_id, cliente_id FROM apolices),
claimed AS (
    SELECT cliente_id, count(DISTINCT sinistro_id) AS claims
    FROM sinistros JOIN holders USING (apolice_id)
    GROUP BY ALL
),
billed AS (
    SELECT
        cliente_id,
        (20000 * count(*) FILTER (status = 'Inadimplente') + count(*)) // (2 * count(*)) / 100
            AS rate
    FROM (SELECT DISTINCT * FROM pagamentos) JOIN holders USING (apolice_id)
    GROUP BY cliente_id
),
scored AS (
    SELECT
        cliente_id,
        score_risco,
        coalesce(claims, 0) AS qtd_sinistros,
        rate AS taxa_inadimplencia_pct,
        rank() OVER (ORDER BY score_risco NULLS FIRST) + rank() OVER (ORDER BY claims NULLS FIRST)
            + rank() OVER (ORDER BY rate NULLS FIRST) - 3 AS points
    FROM clientes LEFT JOIN claimed USING (cliente_id) LEFT JOIN billed USING (cliente_id)
)
SELECT
    * EXCLUDE (points),
    coalesce(100 * points / nullif(3 * (count(*) OVER () - 1), 0), 0) AS score_composto,
    rank() OVER (ORDER BY points DESC) AS rank_composto
FROM scored
