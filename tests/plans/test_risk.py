import pytest

from coverbook.plans.risk import profile, ranking, scoring
from coverbook.schema import CORE_TABLES, PAYMENT_STATUSES
from tests.support import make_dataframe, make_rows, collect_tuples


def make_core_tables(spark, *table_rows):
    return [
        make_dataframe(spark, name, rows)
        for name, rows in zip(CORE_TABLES, table_rows, strict=True)
    ]


def test_risk_profile_counts_all_claims_and_excludes_late_payments_from_defaults(spark):
    tables = make_core_tables(
        spark,
        make_rows("cliente_id", (1,), (2,)),
        make_rows("apolice_id cliente_id status", (10, 1, "Cancelada")),
        make_rows(
            "sinistro_id status valor_pago",
            (1, "Pago", 70),
            (2, "Negado", 5),
            apolice_id=10,
        ),
        make_rows("pagamento_id status", *enumerate(PAYMENT_STATUSES), apolice_id=10),
    )
    metrics = [
        row[5:]
        for row in sorted(collect_tuples(profile.customer_risk_profile(*tables)))
    ]
    assert metrics == [(2, 75, 1, 3, 33.33), (0, 0, 0, 0, None)]


@pytest.mark.parametrize("limit", [1, 4, 20, None, 1_000_000])
def test_ties_share_a_rank_and_ranks_are_independent_of_limit(spark, limit):
    scores = [10, 10, 10, 7, 3, None]
    claim_counts = [2, 2, 0, 5, 0, 9]
    claim_policy_ids = [
        policy_id for policy_id, count in enumerate(claim_counts) for _ in range(count)
    ]
    tables = make_core_tables(
        spark,
        make_rows("cliente_id score_risco", *enumerate(scores), estado="SP"),
        make_rows("apolice_id cliente_id", *enumerate(range(6))),
        make_rows("sinistro_id apolice_id", *enumerate(claim_policy_ids)),
        [],
    )
    ranked_df = ranking.customer_risk_ranking(*tables, limit=limit)
    ranks = [(row[0], *row[-3:]) for row in collect_tuples(ranked_df)]
    expected = [
        (0, 1, 1, 1),
        (1, 1, 1, 1),
        (2, 3, 1, 2),
        (3, 4, 4, 2),
        (4, 5, 5, 3),
        (5, 6, 6, 4),
    ]
    assert (ranks if limit else sorted(ranks)) == expected[:limit]


def test_composite_risk_is_zero_for_single_customer(spark):
    tables = make_core_tables(
        spark, make_rows("cliente_id score_risco", (1, 10)), [], [], []
    )
    assert collect_tuples(scoring.customer_composite_risk(*tables)) == [
        (1, 10, 0, None, 0.0, 1)
    ]
