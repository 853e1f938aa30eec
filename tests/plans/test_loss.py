from datetime import date

import numpy as np
import pytest

from coverbook.plans.loss import breakdowns, by_line, intervals, periods, queries
from coverbook.schema import CLAIMS, CUSTOMERS, POLICIES
from coverbook.sources.book import Book
from tests.support import column, make_dataframe, make_rows, run_sql, collect_tuples

POLICY_COLUMNS = "apolice_id ramo status premio_anual"
CLAIM_COLUMNS = "sinistro_id apolice_id status valor_pago"


def compute_loss_ratios(spark, policies, claims=()):
    return collect_tuples(
        by_line.loss_ratio_by_line(
            make_dataframe(spark, POLICIES, make_rows(POLICY_COLUMNS, *policies)),
            make_dataframe(spark, CLAIMS, make_rows(CLAIM_COLUMNS, *claims)),
        )
    )


def test_loss_ratio_divides_paid_claims_on_any_policy_by_active_premium(spark):
    policies = [(1, "Auto", "Ativa", 1000), (2, "Auto", "Cancelada", 700)]
    claims = [
        (1, 2, "Pago", 1500),
        (2, 1, "Negado", 50),
        (3, 1, "PAGO", 50),
        (4, 99, "Pago", 50),
    ]
    assert compute_loss_ratios(spark, policies, claims) == [
        ("Auto", 1, 1000, 1, 1500, 150.0)
    ]


def test_loss_ratio_handles_lines_without_claims_premium_name_or_active_policy(spark):
    policies = [
        (1, "Vida", "Ativa", 100),
        (2, "Auto", "Ativa", 0),
        (3, None, "Ativa", 100),
        (4, "Saúde", "Vencida", 100),
        (5, "Residencial", "Ativa", 300),
    ]
    claims = [(1, 3, "Pago", 10), (2, 4, "Pago", 10), (3, 5, "Pago", 100)]
    assert compute_loss_ratios(spark, policies, claims) == [
        ("Residencial", 1, 300, 1, 100, 33.33),
        ("Vida", 1, 100, 0, 0, 0.0),
        (None, 1, 100, 0, 0, 0.0),
        ("Auto", 1, 0, 0, 0, None),
    ]


def test_duplicate_policy_is_counted_once_but_summed_twice(spark):
    policies = [(1, "Auto", "Ativa", 100)] * 2
    assert compute_loss_ratios(spark, policies, [(1, 1, "Pago", 30)]) == [
        ("Auto", 1, 200, 2, 60, 30.0)
    ]


def test_loss_ratio_of_exactly_sixty_percent_is_not_healthy(spark):
    policies = make_rows(
        POLICY_COLUMNS, (1, "Auto", "Ativa", 0.35), (2, "Vida", "Ativa", 1)
    )
    claims = make_rows(CLAIM_COLUMNS, (1, 1, "Pago", 0.21), (2, 2, "Pago", 0.59))
    cube_df = breakdowns.loss_ratio_cube(
        make_dataframe(spark, CUSTOMERS),
        make_dataframe(spark, POLICIES, policies),
        make_dataframe(spark, CLAIMS, claims),
    )
    healthy_by_line = dict(
        collect_tuples(cube_df.filter("nivel = 3"), "ramo", "saudavel")
    )
    assert healthy_by_line == {"Auto": False, "Vida": True}


def test_earned_premium_accrues_daily_until_reporting_date(spark):
    term = {"data_inicio": "2023-12-22", "data_fim": "2024-12-22"}
    policies = make_rows(POLICY_COLUMNS, (1, "Auto", "Ativa", 365), **term)
    claim_dates = ["2023-12-21", "2023-12-22", "2024-01-04", "2024-01-05"]
    paid_claim = {"apolice_id": 1, "status": "Pago", "valor_pago": 2}
    claims = make_rows(
        "sinistro_id data_ocorrencia", *enumerate(claim_dates), **paid_claim
    )
    earned_df = periods.earned_loss_ratio_by_year(
        make_dataframe(spark, POLICIES, policies),
        make_dataframe(spark, CLAIMS, claims),
        date(2024, 1, 5),
    )
    assert sorted(collect_tuples(earned_df)) == [
        ("Auto", 2023, 10, 10.0, 1, 2, 20.0),
        ("Auto", 2024, 4, 4.0, 1, 2, 50.0),
    ]


POLICY_AMOUNTS_SQL = """
    SELECT ramo, list(premium::DOUBLE), list(coalesce(loss, 0)::DOUBLE)
    FROM (
        SELECT DISTINCT *, coalesce(if(status = 'Ativa', premio_anual, 0), 0) AS premium
        FROM apolices WHERE ramo IS NOT NULL
    )
    LEFT JOIN (
        SELECT apolice_id, sum(valor_pago) AS loss
        FROM (SELECT DISTINCT * FROM sinistros WHERE status = 'Pago') GROUP BY ALL
    ) USING (apolice_id)
    GROUP BY ramo
    HAVING count(*) FILTER (premium > 0) >= 30 AND sum(premium) > 0
"""


def test_intervals_match_reference_bootstrap(spark, any_book):
    intervals_by_line = {
        line: rest
        for line, *rest in collect_tuples(queries.loss_ratio_intervals(spark, any_book))
    }
    _, line_amounts = run_sql(any_book, POLICY_AMOUNTS_SQL)
    assert line_amounts and set(intervals_by_line) == {
        line for line, *_ in line_amounts
    }
    for line, *amounts in line_amounts:
        premium, loss = np.array(sorted(zip(*amounts))).T
        sample_indices = np.random.default_rng(0).integers(
            len(loss), size=(5_000, len(loss))
        )
        ratios = (
            100 * loss[sample_indices].sum(axis=1) / premium[sample_indices].sum(axis=1)
        )
        policy_count, ratio, lower, upper = intervals_by_line[line]
        assert (policy_count, ratio) == (
            len(loss),
            pytest.approx(100 * loss.sum() / premium.sum()),
        )
        assert np.percentile(ratios, 0.5) <= lower <= np.percentile(ratios, 5)
        assert np.percentile(ratios, 95) <= upper <= np.percentile(ratios, 99.5)


def test_intervals_depend_on_seed_but_not_on_partitioning(spark, odd_book):
    book = Book(spark, odd_book)

    def compute_lower_bounds(num_partitions, seed):
        intervals_df = intervals.loss_ratio_intervals(
            book.policies.repartition(num_partitions),
            book.claims.repartition(num_partitions),
            seed,
        )
        return sorted(column(intervals_df, "limite_inferior"))

    assert (
        compute_lower_bounds(1, 42)
        == compute_lower_bounds(5, 42)
        != compute_lower_bounds(5, 43)
    )
