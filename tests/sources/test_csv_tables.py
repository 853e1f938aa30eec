from datetime import date

import pytest

from coverbook import schema
from coverbook.sources.csv_tables import read_csv, write_csv
from tests.odd_book import EDGE_CASE_TEXTS, LINE_BREAK_TEXTS
from tests.support import assert_same_rows, make_dataframe, make_rows, collect_tuples


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    chars = ['"', "\\", ",", "\n", "\r", " ", "\x00", "a"]
    texts = [*EDGE_CASE_TEXTS, *LINE_BREAK_TEXTS, *chars, None, "\ufeffmark", "Saúde"]
    texts += [a + b + c for a in chars for b in chars for c in ["", *chars]]
    rows = make_rows(
        "cliente_id nome segmento", *((i, text, text) for i, text in enumerate(texts))
    )
    customers_df = make_dataframe(spark, schema.CUSTOMERS, rows).select(
        "cliente_id", "nome", "segmento"
    )
    expected = [(i, text or None, text or None) for i, text in enumerate(texts)]
    assert_same_rows(
        collect_tuples(write_csv(customers_df, tmp_path, "clientes")), expected
    )


def test_export_writes_standard_csv_with_header(spark, tmp_path):
    columns = "pagamento_id valor data_vencimento status"
    payments_df = make_dataframe(
        spark, schema.PAYMENTS, make_rows(columns, (1, -0.5, "2024-02-29", 'já "pago"'))
    )
    write_csv(payments_df.coalesce(1), tmp_path, "pagamentos")
    (csv_path,) = (tmp_path / "pagamentos").glob("*.csv")
    assert csv_path.read_text(encoding="utf-8").splitlines() == [
        "pagamento_id,apolice_id,valor,data_vencimento,status",
        '1,,-0.50,2024-02-29,"já ""pago"""',
    ]


def test_export_overwrites_previous_export(spark, tmp_path):
    write_csv(spark.range(50), tmp_path, "numbers")
    assert_same_rows(
        collect_tuples(write_csv(spark.range(2), tmp_path, "numbers")), [(0,), (1,)]
    )


@pytest.mark.parametrize("name", ["clientes", "clientes/mine.csv", "", ".."])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    user_file = tmp_path / "clientes" / "mine.csv"
    user_file.parent.mkdir()
    user_file.write_text("keep me")
    with pytest.raises((FileExistsError, ValueError)):
        write_csv(spark.range(2), tmp_path, name)
    assert user_file.read_text() == "keep me"


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text(
        "id,ramo,valor,dia\n3000000000,Saúde,500.0,2020-06-17\n", encoding="utf-8"
    )
    assert collect_tuples(read_csv(spark, path)) == [
        (3_000_000_000, "Saúde", 500.0, date(2020, 6, 17))
    ]
