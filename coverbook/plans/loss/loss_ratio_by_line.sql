WITH entries AS (
    SELECT ramo, apolice_id, premio_anual FROM apolices WHERE status = 'Ativa'
    UNION ALL BY NAME
    SELECT ramo, sinistro_id, valor_pago
    FROM (FROM sinistros WHERE status = 'Pago') JOIN apolices USING (apolice_id)
    WHERE ramo IS NOT NULL
),
lines AS (
    SELECT
        ramo,
        count(DISTINCT apolice_id) AS total_apolices,
        (sum(premio_anual) * 100)::HUGEINT AS premium_cents,
        count(sinistro_id) AS total_sinistros,
        coalesce(sum(valor_pago) * 100, 0)::HUGEINT AS paid_cents
    FROM entries
    GROUP BY ramo
)
SELECT
    ramo,
    total_apolices,
    premium_cents / 100 AS total_premios,
    total_sinistros,
    paid_cents / 100 AS total_pago,
    sign(paid_cents) * sign(premium_cents)
        * ((20000 * abs(paid_cents) + abs(premium_cents)) // nullif(2 * abs(premium_cents), 0))
        / 100 AS sinistralidade_pct
FROM lines
WHERE total_apolices > 0
ORDER BY sinistralidade_pct DESC NULLS LAST, ramo NULLS LAST
