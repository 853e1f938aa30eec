from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.jobs import exporting
from tests.support import make_dataframe, make_rows, measure_rows_read, collect_tuples

COLUMNS = "pagamento_id apolice_id valor data_vencimento status"


def export_payments(spark, folder, *rows):
    payments = make_dataframe(spark, schema.PAYMENTS, make_rows(COLUMNS, *rows))
    return exporting.export_tables({schema.PAYMENTS: payments}, str(folder)).drop(
        "tabela"
    )


def test_control_totals_handle_nulls_duplicates_and_special_characters(spark, tmp_path):
    duplicate = (1, 1, 1, None, " não\n")
    other_rows = [
        (2, 1, -0.25, None, ""),
        (None, None, None, None, None),
        (1, 2, 1, None, "1"),
    ]
    assert collect_tuples(
        export_payments(spark, tmp_path, duplicate, duplicate, *other_rows)
    ) == [
        ("pagamento_id", 5, 1, 2, None, None),
        ("apolice_id", 5, 1, 2, None, None),
        ("valor", 5, 1, 2, None, Decimal("2.75")),
        ("data_vencimento", 5, 5, 0, None, None),
        ("status", 5, 2, 2, 11, None),
    ]


def test_control_totals_are_zero_for_empty_table(spark, tmp_path):
    assert collect_tuples(export_payments(spark, tmp_path)) == [
        ("pagamento_id", 0, 0, 0, None, None),
        ("apolice_id", 0, 0, 0, None, None),
        ("valor", 0, 0, 0, None, 0),
        ("data_vencimento", 0, 0, 0, None, None),
        ("status", 0, 0, 0, 0, None),
    ]


@pytest.mark.parametrize("width", [1, 70])
def test_control_totals_support_any_number_of_columns(spark, width):
    df = spark.range(100).select(
        [(F.col("id") % (n + 1)).alias(f"c{n}") for n in range(width)]
    )
    totals = exporting.compute_control_totals("numbers", df)
    expected = [(f"c{n}", 100, 0, n + 1) for n in range(width)]
    assert collect_tuples(totals, "coluna", "linhas", "nulos", "distintos") == expected


def test_control_totals_are_unaffected_by_later_export(spark, tmp_path):
    first_totals = export_payments(spark, tmp_path, (1, 1, 1, None, None))
    export_payments(spark, tmp_path)
    assert set(collect_tuples(first_totals, "linhas")) == {(1,)}


def test_exported_files_are_scanned_at_most_twice(spark, tmp_path):
    rows = [(i, i % 7, 1, None, None) for i in range(1_000)]
    rows_read = measure_rows_read(
        spark, lambda: export_payments(spark, tmp_path, *rows).collect()
    )
    assert 0 < rows_read // len(rows) <= 2
