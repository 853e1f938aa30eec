import pytest

from coverbook import schema
from coverbook.plans.quality import amounts, claims, labels
from coverbook.sources.book import Book
from tests.support import (
    assert_same_rows,
    column,
    make_dataframe,
    make_rows,
    collect_tuples,
)


def assert_other_columns_unchanged(before, after, changed_columns):
    for table, columns in changed_columns.items():
        assert (
            after.spark.read.parquet(after.path(table)).schema == schema.SCHEMAS[table]
        )
        assert_same_rows(
            *(
                collect_tuples(book.table(table).drop(*columns))
                for book in (before, after)
            )
        )


def test_standardizing_changes_only_labels_and_is_idempotent(spark, odd_book, tmp_path):
    book = Book(spark, odd_book)
    cleaned_book = Book(spark, tmp_path / "once")
    first_report_df = labels.standardize_book(book, cleaned_book.folder)
    second_report_df = labels.standardize_book(cleaned_book, tmp_path / "twice")
    assert any(column(first_report_df, "alterado")) and not any(
        column(second_report_df, "alterado")
    )
    assert_same_rows(
        *(
            collect_tuples(df.filter("padrao IS NULL"))
            for df in (first_report_df, second_report_df)
        )
    )
    assert_other_columns_unchanged(book, cleaned_book, labels.STANDARD_LABELS)


def test_clamping_changes_only_amounts_and_is_idempotent(spark, odd_book, tmp_path):
    book = Book(spark, odd_book)
    cleaned_book = Book(spark, tmp_path / "once")
    first_report_df = amounts.clamp_book(book, cleaned_book.folder)
    second_report_df = amounts.clamp_book(cleaned_book, tmp_path / "twice")
    assert set(collect_tuples(second_report_df, "abaixo", "acima")) == {(0, 0)}
    assert_same_rows(
        collect_tuples(second_report_df, "coluna", "valores", "soma_original"),
        collect_tuples(first_report_df, "coluna", "valores", "soma_limitada"),
    )
    assert_other_columns_unchanged(book, cleaned_book, schema.VALUE_RANGES)


def test_clamping_in_place_is_rejected(spark, odd_book):
    with pytest.raises(ValueError, match="cannot be rewritten"):
        amounts.clamp_book(Book(spark, odd_book), f"file://{odd_book}/")


def test_each_claim_is_written_once_as_valid_or_quarantined(spark, odd_book, tmp_path):
    book = Book(spark, odd_book)
    target_book = Book(spark, tmp_path)
    claims.validate_claims(book, tmp_path)
    quarantine_df = spark.read.parquet(target_book.path(claims.QUARANTINE_TABLE))
    assert all(column(quarantine_df, "falhas"))
    assert all(
        column(claims.check_claim_rules(book.policies, target_book.claims), "valido")
    )
    stored_rows = collect_tuples(target_book.claims) + collect_tuples(
        quarantine_df, *book.claims.columns
    )
    assert_same_rows(stored_rows, collect_tuples(book.claims.distinct()))


def test_minimum_settlement_is_sixty_percent_rounded_down(spark):
    common_fields = {"apolice_id": 1, "status": "Pago", "data_ocorrencia": "2023-01-01"}
    paid_amounts = enumerate([0.58, 0.59, 0.99, 1.00])
    rows = make_rows(
        "sinistro_id valor_pago", *paid_amounts, valor_reclamado=0.99, **common_fields
    )
    validated_df = claims.check_claim_rules(
        make_dataframe(spark, schema.POLICIES, [{"apolice_id": 1}]),
        make_dataframe(spark, schema.CLAIMS, [*rows, {"sinistro_id": 4}]),
    )
    failures = column(validated_df.orderBy("sinistro_id"), "falhas")
    assert failures == ["pago", "", "", "pago", "apolice,status,data,reclamado,pago"]
