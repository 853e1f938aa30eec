"""Test that queries scale the partition count with input size to limit rows per task."""

from datetime import date

import pytest

from coverbook import schema
from coverbook.catalog import discover_queries
from coverbook.operators import skew, width
from tests.support import (
    assert_same_rows,
    make_rows,
    measure_shuffled_rows_per_task,
    collect_tuples,
    write_book,
)

ROWS_PER_TASK = 4_000
QUERIES = [
    "claims_payment_standing",
    "claim_fraud_model",
    "payment_status_roll_rates",
    "anomaly_score_backtest",
    "claim_anomaly_scores",
    "default_streaks",
    "instalment_default_model",
    "customer_composite_risk",
    "customer_clusters",
    "policy_ledger",
    "risk_score_backtest",
    "customer_cohort_value",
    "clean_book_publish",
    "premium_billing_gaps",
    "collected_loss_ratio_monthly",
    "key_integrity_audit",
]
BROAD_QUERIES = [
    "claim_anomaly_scores",
    "anomaly_score_backtest",
    "customer_composite_risk",
    "risk_score_backtest",
    "premium_billing_gaps",
    "collected_loss_ratio_monthly",
    "policy_ledger",
]


@pytest.fixture(scope="module")
def long_book(tmp_path_factory):
    """Write a synthetic book with 30,000 instalments (a third on one policy) plus duplicates."""
    statuses = (*schema.PAYMENT_STATUSES, *[schema.PAID] * 6, *[schema.DEFAULTED] * 2)
    payments = [
        (
            i,
            i % 400 if i % 3 else 0,
            i % 90,
            date(2023, 1 + i // 2_500, 5),
            statuses[i % 11],
        )
        for i in range(30_000)
    ]
    return write_book(
        tmp_path_factory.mktemp("long"),
        clientes=make_rows(
            "cliente_id score_risco data_cadastro",
            *((i, 1 + i % 10, date(2022 + i % 2, 1 + i % 12, 9)) for i in range(150)),
        ),
        apolices=make_rows(
            "apolice_id cliente_id ramo premio_anual",
            *((i, i % 160, schema.LINES[i % 5], 900 + i) for i in range(390)),
            status=schema.ACTIVE,
            importancia_segurada=50_000,
            data_inicio="2023-01-01",
            data_fim="2024-01-01",
        ),
        sinistros=make_rows(
            "sinistro_id apolice_id data_ocorrencia valor_reclamado valor_pago",
            *(
                (i, i % 250, date(2022 + i % 2, 1 + i % 11, 5), 7 * i, 5 * i)
                for i in range(300)
            ),
            status=schema.PAID,
        ),
        pagamentos=make_rows(
            "pagamento_id apolice_id valor data_vencimento status",
            *payments,
            *payments[::97],
        ),
        investigacoes=make_rows(
            "investigacao_id sinistro_id",
            *((i, 7 * i) for i in range(40)),
            resultado=schema.FRAUD,
        ),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_limits_task_size_without_changing_results(
    spark, long_book, configure, monkeypatch, name
):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    results = []

    def run_query():
        results.append(collect_tuples(discover_queries()[name](spark, long_book)))

    assert measure_shuffled_rows_per_task(spark, run_query) > 2 * ROWS_PER_TASK
    monkeypatch.setattr(width, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(
        skew, "MAX_ROWS_PER_SHARE", ROWS_PER_TASK // skew.SHARES_PER_PARTITION
    )
    assert measure_shuffled_rows_per_task(spark, run_query) < 1.25 * ROWS_PER_TASK
    assert results[0]
    assert_same_rows(*results)


@pytest.fixture(scope="module")
def broad_book(tmp_path_factory):
    """Write a synthetic book with 20,000 IDs per table.

    Each child table contains duplicates and has a tenth of its rows on one parent key.
    """
    ids = [*range(20_000), *range(0, 20_000, 97)]
    id_pairs = [(i, i if i % 10 else 0) for i in ids]
    dates = [date(2023, month, 5) for month in range(1, 13)]
    statuses = (*schema.PAYMENT_STATUSES, *[schema.PAID] * 4)
    return write_book(
        tmp_path_factory.mktemp("broad"),
        clientes=make_rows(
            "cliente_id score_risco data_cadastro",
            *((i, 1 + i % 9, date(2022 + i % 2, 1, 9)) for i in range(20_000)),
        ),
        apolices=make_rows(
            "apolice_id cliente_id ramo premio_anual",
            *(
                (i, customer_id, schema.LINES[i % 5], 40 + i % 70)
                for i, customer_id in id_pairs
            ),
            status=schema.ACTIVE,
            importancia_segurada=50_000,
            data_inicio="2023-01-01",
            data_fim="2024-01-01",
        ),
        sinistros=make_rows(
            "sinistro_id apolice_id data_ocorrencia valor_reclamado valor_pago",
            *(
                (i, policy_id, dates[i % 11], 500 + i % 900, i % 500)
                for i, policy_id in id_pairs
            ),
            status=schema.PAID,
        ),
        pagamentos=make_rows(
            "pagamento_id apolice_id valor data_vencimento status",
            *(
                (i, policy_id, i % 90, dates[i % 12], statuses[i % 7])
                for i, policy_id in id_pairs
            ),
        ),
        investigacoes=make_rows(
            "investigacao_id sinistro_id resultado",
            *(
                (i, claim_id, None if i % 3 else schema.FRAUD)
                for i, claim_id in id_pairs
            ),
        ),
    )


@pytest.fixture
def shrink_tasks(configure, monkeypatch):
    """Use two shuffle partitions and return a function that lowers the per-task row limit.

    The lower limit leaves room for rows from three tables in a single task.
    """
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def lower_row_limit():
        row_limit = ROWS_PER_TASK // 3
        monkeypatch.setattr(width, "ROWS_PER_TASK", row_limit)
        monkeypatch.setattr(
            skew, "MAX_ROWS_PER_SHARE", row_limit // skew.SHARES_PER_PARTITION
        )
        # Sample only a fraction of the rows, as would happen with any large table.
        monkeypatch.setattr(skew, "MIN_ROWS_PER_SHARE", skew.MAX_ROWS_PER_SHARE)

    return lower_row_limit


@pytest.mark.parametrize("name", BROAD_QUERIES)
def test_limits_task_size_when_all_tables_are_large(
    spark, broad_book, shrink_tasks, name
):
    results = []

    def run_query():
        results.append(collect_tuples(discover_queries()[name](spark, broad_book)))

    assert measure_shuffled_rows_per_task(spark, run_query) > 2 * ROWS_PER_TASK
    shrink_tasks()
    assert measure_shuffled_rows_per_task(spark, run_query) < ROWS_PER_TASK
    assert results[0]
    assert_same_rows(*results)


def test_customer_clusters_are_unchanged_with_more_partitions(
    spark, broad_book, shrink_tasks
):
    query = discover_queries()["customer_clusters"]
    baseline_rows = collect_tuples(query(spark, broad_book))
    shrink_tasks()
    assert_same_rows(collect_tuples(query(spark, broad_book)), baseline_rows)
