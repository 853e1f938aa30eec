from datetime import date

import pytest

from coverbook import schema
from coverbook.catalog import discover_queries
from coverbook.jobs import loading, publishing, queries
from coverbook.sources.book import Book
from coverbook.sources.delivery import Delivery, HeaderError
from tests.support import (
    Interrupted,
    assert_matches_reference_sql,
    assert_quarantined,
    assert_same_rows,
    column,
    list_data_files,
    interrupt_after_write,
    collect_tuples,
)


def published_files(folder):
    return {
        report.name: list_data_files(folder / report.name)
        for report in publishing.FULL_REPORTS
    }


def rewritten_reports(before, after):
    return {name for name in after if after[name] != before[name]}


def test_restart_writes_only_incomplete_reports_and_rerun_overwrites_all(
    spark, odd_book, tmp_path, monkeypatch
):
    interrupt_after_write(monkeypatch, "lapse_risk")
    with pytest.raises(Interrupted):
        queries.full_reports_publish(spark, odd_book, tmp_path)
    interrupted_files = published_files(tmp_path)

    digest = queries.full_reports_publish(spark, odd_book, tmp_path)
    assert_matches_reference_sql(digest, queries.full_reports_publish, odd_book)
    completed_files = published_files(tmp_path)
    assert rewritten_reports(interrupted_files, completed_files) == {"lapse_risk"}

    queries.full_reports_publish(spark, odd_book, tmp_path)
    assert rewritten_reports(completed_files, published_files(tmp_path)) == set(
        completed_files
    )
    for name in completed_files:
        report = spark.read.parquet(str(tmp_path / name)).drop("posicao")
        assert_matches_reference_sql(report, discover_queries()[name], odd_book)


def test_interrupted_run_is_not_resumed_for_different_date(
    spark, odd_book, tmp_path, monkeypatch
):
    interrupt_after_write(monkeypatch, "customer_ltv")
    with pytest.raises(Interrupted):
        publishing.publish_reports(Book(spark, odd_book), tmp_path, date(2022, 1, 1))
    digest = queries.full_reports_publish(spark, odd_book, tmp_path)
    assert_matches_reference_sql(digest, queries.full_reports_publish, odd_book)


def test_nothing_is_written_if_an_input_is_missing(spark, tmp_path):
    for table in (schema.CUSTOMERS, schema.CLAIMS, schema.PAYMENTS):
        (tmp_path / f"{table}.csv").write_text(",".join(schema.SCHEMAS[table].names))
    with pytest.raises(FileNotFoundError, match="No input for table apolices"):
        publishing.summarize_delivery(Delivery(spark, tmp_path), tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_load_overwrites_catalog_tables_and_quarantine(
    spark, odd_book, sample_book, tmp_path
):
    queries.csv_portfolio_load(spark, sample_book, tmp_path)
    summary = queries.csv_portfolio_load(spark, odd_book, tmp_path)
    assert_matches_reference_sql(summary, queries.csv_portfolio_load, odd_book)
    assert_same_rows(
        collect_tuples(summary.groupBy("tabela").sum("carregadas")),
        [(table, spark.table(table).count()) for table in schema.CORE_TABLES],
    )
    quarantine = spark.read.parquet(
        Book(spark, tmp_path).path(loading.QUARANTINE_TABLE)
    )
    assert (
        sum(column(quarantine, "ocorrencias")) == sum(column(summary, "rejeitadas")) > 0
    )
    assert_quarantined(quarantine, odd_book)


def test_summary_job_writes_same_quarantine_as_load(spark, odd_book, tmp_path):
    queries.csv_to_summary_reports(spark, odd_book, tmp_path)
    assert_quarantined(
        spark.read.parquet(Book(spark, tmp_path).path(loading.QUARANTINE_TABLE)),
        odd_book,
    )


def test_strict_load_rejects_swapped_columns_and_writes_nothing(spark, tmp_path):
    for table in schema.CORE_TABLES:
        (tmp_path / f"{table}.csv").write_text(",".join(schema.SCHEMAS[table].names))
    swapped_csv = "apolice_id,pagamento_id,valor,data_vencimento,status\n1,2,,,\n"
    (tmp_path / "pagamentos.csv").write_text(swapped_csv)
    with pytest.raises(
        HeaderError, match="pagamentos.csv is headed apolice_id,pagamento_id"
    ):
        loading.load_delivery(
            Delivery(spark, tmp_path), Book(spark, tmp_path / "output")
        )
    assert not (tmp_path / "output").exists()


def test_masked_export_contains_no_real_names(spark, odd_book, tmp_path):
    queries.masked_customer_export(spark, odd_book, tmp_path)
    csv_text = "".join(
        path.read_text(encoding="utf-8") for path in tmp_path.rglob("*.csv")
    )
    assert "Cliente_7," in csv_text and "Lima" not in csv_text
