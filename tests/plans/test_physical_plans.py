"""Check the physical plan properties that queries need to scale to large datasets."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from coverbook.catalog import discover_queries
from coverbook.schema import CORE_TABLES, PAYMENTS
from coverbook.sources.book import Book
from tests.support import get_physical_plan, measure_rows_read

QUERIES = discover_queries()
REPORTS = [name for name, query in QUERIES.items() if ".plans." in query.__module__]


@pytest.fixture
def plans(spark, odd_book, configure, monkeypatch):
    """Return a function that captures a query's checkpoint plans, followed by its final plan."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )
    original_checkpoint = DataFrame.checkpoint
    checkpoint_plans = []

    def record_checkpoint(df):
        checkpoint_plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def capture_plans(name):
        result_df = QUERIES[name](spark, odd_book)
        return "\n".join([*checkpoint_plans, get_physical_plan(result_df)])

    monkeypatch.setattr(DataFrame, "checkpoint", record_checkpoint)
    return capture_plans


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cartesian_or_nested_loop_joins(plans, name):
    assert not re.findall("Python|Pandas|CartesianProduct|NestedLoopJoin", plans(name))


@pytest.mark.parametrize(
    "name",
    ["customer_ltv_all", "lapse_risk", "policy_ledger", "claims_payment_standing"],
)
def test_full_table_windows_are_partitioned_by_slice(plans, name):
    windows = re.findall(r"Window \[.*", plans(name))
    assert windows and all("_slice" in window for window in windows)


@pytest.mark.parametrize("name", ["loss_ratio_by_line", "customer_risk_profile"])
def test_each_table_is_scanned_once(plans, name):
    scanned_tables = re.findall(r"FileScan.*/(\w+)\.parquet", plans(name))
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))


def test_scan_uses_predicate_pushdown_and_column_pruning(plans):
    (scan,) = re.findall("FileScan.*", plans("monthly_claims_trend"))
    assert "EqualTo(status,Pago)" in scan
    assert "struct<data_ocorrencia:date,status:string,valor_pago:decimal(18,2)>" in scan


def test_top_n_filters_payments_with_broadcast_join_before_shuffle(plans):
    plan_above_scan = plans("customer_risk_ranking").partition("pagamentos.parquet")[0]
    assert "BroadcastHashJoin" in plan_above_scan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "name", ["policy_ledger", "default_streaks", "risk_score_backtest"]
)
def test_payments_are_read_at_most_twice(spark, odd_book, tmp_path, name):
    source_book = Book(spark, odd_book)
    book = Book(spark, tmp_path)
    book.write(
        {table: source_book.table(table).limit(0) for table in CORE_TABLES}
        | {PAYMENTS: source_book.payments}
    )
    rows_read = measure_rows_read(
        spark, lambda: QUERIES[name](spark, tmp_path).collect()
    )
    assert 0 < rows_read <= 2 * book.payments.count()
