"""Test header-based CSV reading. All files and their errors are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from coverbook import schema
from coverbook.jobs import loading, queries
from coverbook.sources.book import Book
from coverbook.sources.delivery import Delivery, HeaderError
from coverbook.sources.headed_csv import read_by_header
from tests.support import (
    assert_same_rows,
    measure_bytes_spilled,
    column,
    collect_tuples,
)

HEADER = "pagamento_id,apolice_id,valor,data_vencimento,status"


def payments(spark, folder, *file_contents, **options):
    for index, text in enumerate(file_contents):
        (folder / f"{index}.csv").write_text(text, encoding="utf-8", newline="")
    return read_by_header(spark, str(folder), schema.PAYMENTS, **options)


def test_columns_are_mapped_by_header_per_file(spark, tmp_path):
    payments_df = payments(
        spark,
        tmp_path,
        f'{HEADER}\n1,10,-1.5025,2024-02-29," a\r\n""b"" \\"\n',
        '\ufeff"valor",apolice_id,pagamento_id,data_vencimento,status\r\n'
        '0.30000000000000004,20,2,,Pago\r\n,,3,,\r\n,,4,,"a,b"\r\n',
        HEADER,
    )
    assert_same_rows(
        collect_tuples(payments_df),
        [
            (1, 10, Decimal("-1.5025"), date(2024, 2, 29), ' a\r\n"b" \\'),
            (2, 20, Decimal("0.30000000000000004"), None, "Pago"),
            (3, None, None, None, None),
            (4, None, None, None, "a,b"),
        ],
    )


def test_amounts_can_be_rounded_to_cents(spark, tmp_path):
    payments_df = payments(
        spark, tmp_path, f"{HEADER}\n1,,1.005,,\n", amounts=schema.MONEY
    )
    assert column(payments_df, "valor") == [Decimal("1.01")]


@pytest.mark.parametrize(
    ("header", "fault"),
    [
        (HEADER.removesuffix(",status"), "lacks status"),
        (HEADER.replace("status", "valor"), "lacks status and repeats valor"),
        (f"{HEADER},valor", "repeats a column"),
    ],
)
def test_invalid_header_error_includes_file_name_and_reason(
    spark, tmp_path, header, fault
):
    with pytest.raises(HeaderError, match=f"1.csv {fault}"):
        payments(spark, tmp_path, f"{HEADER}\n1,,,,\n", f"{header}\n2,,,,\n")


@pytest.mark.parametrize(
    ("first", "fault"),
    [
        ("1,,,,", "lacks pagamento_id and lacks apolice_id and lacks valor"),
        (",,,,", "lacks pagamento_id and lacks apolice_id and lacks valor"),
        (HEADER.replace("pagamento_id", "id"), r"lacks pagamento_id\."),
        (HEADER.replace("valor", "valor_pago"), r"lacks valor\."),
    ],
)
def test_valid_header_must_be_first_record(spark, tmp_path, first, fault):
    folder = tmp_path / "março 100%"
    folder.mkdir()
    with pytest.raises(HeaderError, match=f"1.csv {fault}"):
        payments(spark, folder, f"{HEADER}\n1,,,,\n", f"{first}\n{HEADER}\n2,,,,\n")


def test_repeated_headers_are_dropped_and_edge_case_records_preserved(spark, tmp_path):
    reversed_header = ",".join(reversed(HEADER.split(",")))
    payments_df = payments(
        spark,
        tmp_path,
        f"{HEADER}\n1,,,,status\n{HEADER}\n1,,,,status\n,,,,\n",
        f"{reversed_header}\nvalor,,,,2\n",
        "",
    )
    expected = [(1, "status"), (1, "status"), (None, None), (2, "valor")]
    assert_same_rows(collect_tuples(payments_df, "pagamento_id", "status"), expected)


def test_header_detection_does_not_buffer_records(spark, tmp_path):
    records = "".join(f"{i},{i % 7},1.50,2024-01-31,Pago\n" for i in range(5_000))
    # Sorts read the spill threshold from the application's SparkConf, not the session config.
    spark_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    spark_conf.set(threshold_key, "1000")
    try:
        bytes_spilled = measure_bytes_spilled(
            spark, lambda: payments(spark, tmp_path, f"{HEADER}\n{records}")
        )
    finally:
        spark_conf.remove(threshold_key)
    assert bytes_spilled == 0


@pytest.mark.parametrize(
    ("record", "fault"), [("1,,N/D,,", "N/D is no valor"), ("1,,", "5 fields")]
)
def test_read_fails_on_malformed_record(spark, tmp_path, record, fault):
    with pytest.raises(PySparkException, match=fault):
        payments(spark, tmp_path, f"{HEADER}\n{record}\n").collect()


def test_portfolio_export_round_trips(spark, odd_book, tmp_path):
    queries.csv_portfolio_export(spark, odd_book, tmp_path / "csv")
    loading.load_by_header(
        Delivery(spark, tmp_path / "csv"), Book(spark, tmp_path / "book")
    )
    for table in schema.CORE_TABLES:
        expected_df = Book(spark, odd_book).table(table).replace("", None)
        assert_same_rows(
            collect_tuples(spark.table(table)), collect_tuples(expected_df)
        )
