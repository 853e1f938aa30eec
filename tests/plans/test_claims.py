from datetime import date

from coverbook.plans.claims import audit, queries, settlement, trend
from coverbook.schema import CLAIMS, POLICIES
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_rows,
    run_sql,
    collect_tuples,
)


def make_paid_claims(spark, *dates_and_amounts):
    rows = make_rows(
        "data_ocorrencia valor_pago", *dates_and_amounts, sinistro_id=1, status="Pago"
    )
    return make_dataframe(spark, CLAIMS, rows)


def test_monthly_trend_counts_rows_and_resets_only_ytd_amount_each_year(spark):
    claims_df = make_paid_claims(
        spark,
        ("2022-12-31", 100),
        *[("2023-01-01", 20)] * 2,
        *[("2023-03-15", 15)] * 4,
        (None, 1),
    )
    assert collect_tuples(trend.monthly_claims_trend(claims_df)) == [
        (date(2022, 12, 1), 1, 100, 1.0, None, None, 100),
        (date(2023, 1, 1), 2, 40, 1.5, 1, 1, 40),
        (date(2023, 3, 1), 4, 60, 2.33, 2, 2, 100),
        (None, 1, 1, 2.33, 4, -3, 1),
    ]


def test_lag_is_computed_before_limiting_to_recent_months(spark):
    months = [date(2022 + month // 12, month % 12 + 1, 1) for month in range(14)]
    recent_df = trend.monthly_claims_recent(
        make_paid_claims(spark, *((month, 1) for month in months))
    )
    expected = [(f"{month:%Y-%m}", 1) for month in reversed(months[2:])]
    assert collect_tuples(recent_df, "mes", "sinistros_mes_anterior") == expected


def test_refiled_claim_matches_previous_claim_within_seven_days(spark):
    filings = [
        (1, "2023-01-01", "Pago"),
        (2, "2023-01-08", "Pago"),
        (3, "2023-01-08", None),
    ]
    rows = make_rows(
        "sinistro_id data_ocorrencia status",
        *filings * 2,
        (4, "2023-01-16", "Pago"),
        apolice_id=1,
        causa="Incêndio",
        valor_reclamado=9,
    )
    refiled_df = audit.find_refiled_claims(make_dataframe(spark, CLAIMS, rows))
    assert sorted(collect_tuples(refiled_df)) == [
        (2, 1, 9, 1, 7, True),
        (3, 1, 9, 2, 0, False),
    ]


def test_reserves_apply_chain_ladder_factors_to_recent_quarters(spark):
    payouts = [("2023-04-01", 0, 100), ("2023-04-01", 100, 50), ("2023-04-01", 200, 30)]
    payouts += [("2023-07-01", 0, 100), ("2023-07-01", 100, 150), ("2023-10-01", 0, 10)]
    rows = make_rows(
        "sinistro_id data_ocorrencia dias_resolucao valor_pago",
        *((claim_id, *payout) for claim_id, payout in enumerate(payouts)),
        apolice_id=1,
        status="Pago",
    )
    triangle_df = settlement.claims_development_triangle(
        make_dataframe(spark, POLICIES, [{"apolice_id": 1}]),
        make_dataframe(spark, CLAIMS, rows),
        date(2023, 12, 31),
    )
    assert_same_rows(
        collect_tuples(
            settlement.claim_reserves(triangle_df),
            "desenvolvimento",
            "fator_final",
            "reserva",
        ),
        [(2, 1.0, 0.0), (1, 1.2, 50.0), (0, 2.4, 14.0)],
    )


def test_settlement_curve_right_censors_open_claims(spark):
    rows = make_rows(
        "sinistro_id data_ocorrencia status dias_resolucao",
        (1, "2024-01-01", "Pago", 5),
        (2, "2024-01-22", "Em análise", None),
        (3, "2024-01-01", "Em recurso", 20),
        (4, "2024-01-01", "Negado", 90),
        apolice_id=1,
    )
    curve_df = settlement.claim_settlement_curve(
        make_dataframe(spark, POLICIES, [{"apolice_id": 1}]),
        make_dataframe(spark, CLAIMS, rows),
        date(2024, 2, 1),
    )
    assert_same_rows(
        collect_tuples(curve_df), [(None, 5, 4, 1, 3 / 4), (None, 20, 2, 1, 3 / 8)]
    )


CLAIMED_AMOUNTS_SQL = """
    SELECT ramo, year(data_ocorrencia), list(valor_reclamado::DOUBLE)
    FROM (SELECT DISTINCT * FROM sinistros)
    JOIN (SELECT DISTINCT apolice_id, ramo FROM apolices) USING (apolice_id)
    WHERE valor_reclamado IS NOT NULL AND data_ocorrencia IS NOT NULL
    GROUP BY ALL
"""


def test_approximate_quantiles_are_within_half_a_percentile(spark, any_book):
    amounts_by_group = {
        row[:2]: row[2] for row in run_sql(any_book, CLAIMED_AMOUNTS_SQL)[1]
    }
    actual = collect_tuples(queries.approx_claim_quantiles(spark, any_book))
    assert len(actual) == len(amounts_by_group)
    for line, year, claim_count, *quantiles in actual:
        amounts = amounts_by_group[line, year]
        assert claim_count == len(amounts) and set(quantiles) <= set(amounts)
        for percentile, value in zip((50, 90, 99), quantiles, strict=True):
            assert (
                100 * sum(amount < value for amount in amounts) / claim_count
                <= percentile + 0.5
            )
            assert (
                100 * sum(amount <= value for amount in amounts) / claim_count
                >= percentile - 0.5
            )
