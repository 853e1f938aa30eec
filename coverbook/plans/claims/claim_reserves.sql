WITH triangle AS MATERIALIZED ({{plans/claims/claims_development_triangle}}),
projected AS (
    SELECT
        latest.ramo,
        trimestre,
        latest.desenvolvimento,
        valor_acumulado,
        coalesce(product(ahead.fator), 1) AS fator_final
    FROM triangle AS latest
    LEFT JOIN (SELECT DISTINCT ramo, desenvolvimento, fator FROM triangle) AS ahead
        ON ahead.ramo IS NOT DISTINCT FROM latest.ramo
        AND ahead.desenvolvimento > latest.desenvolvimento
    WHERE latest.desenvolvimento = date_diff('quarter', trimestre, DATE '2023-10-01')
    GROUP BY ALL
)
SELECT
    *,
    valor_acumulado * fator_final AS valor_final,
    valor_acumulado * (fator_final - 1) AS reserva
FROM projected
