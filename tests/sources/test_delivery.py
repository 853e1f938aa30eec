"""Test CSV delivery parsing. All files and malformed lines are synthetic."""

import gzip

import pytest

from coverbook import schema
from coverbook.sources import delivery
from coverbook.sources.delivery import (
    Delivery,
    parse_lines,
    select_valid_records,
    select_rejected_lines,
    restore_delivery,
)
from tests.support import assert_same_rows, make_dataframe, make_rows, collect_tuples

HEADER = "pagamento_id,apolice_id,valor,data_vencimento,status"


def parse_payments(source):
    return parse_lines(source.lines(schema.PAYMENTS), schema.PAYMENTS)


def test_single_file_is_split_across_partitions_without_losing_lines(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    valid_lines = [f"{i},1,9.9,2020-01-01,Pago" for i in range(500)]
    text = "\r\n".join([HEADER, *valid_lines[:250], "", HEADER, "", *valid_lines[250:]])
    (tmp_path / "pagamentos.csv").write_text(text, encoding="utf-8-sig", newline="")

    parsed_df = parse_payments(Delivery(spark, tmp_path))
    assert parsed_df.rdd.getNumPartitions() > 3
    valid_rows = collect_tuples(
        select_valid_records(parsed_df), "pagamento_id", "status"
    )
    assert_same_rows(valid_rows, [(i, "Pago") for i in range(500)])
    assert_same_rows(
        collect_tuples(
            select_rejected_lines(parsed_df, schema.PAYMENTS),
            "arquivo",
            "texto",
            "motivo",
            "ocorrencias",
        ),
        [
            ("pagamentos.csv", "", "campos", 2),
            ("pagamentos.csv", HEADER, "cabecalho", 1),
        ],
    )


def test_reads_directory_with_compressed_and_headerless_files(spark, tmp_path):
    folder = tmp_path / "pagamentos"
    folder.mkdir()
    (folder / "a+b 100%.csv").write_text("1,,,,\n")
    (folder / "c.csv.gz").write_bytes(gzip.compress(f"{HEADER}\n2,,,,\n".encode()))
    parsed_df = parse_payments(Delivery(spark, tmp_path))
    valid_rows = collect_tuples(
        select_valid_records(parsed_df), "pagamento_id", "arquivo"
    )
    assert_same_rows(valid_rows, [(1, "a+b 100%.csv"), (2, "c.csv.gz")])
    assert select_rejected_lines(parsed_df, schema.PAYMENTS).isEmpty()


def test_delivery_files_can_be_queried_as_views_without_loading(spark, tmp_path):
    for table in schema.CORE_TABLES:
        (tmp_path / f"{table}.csv").write_text(f"{HEADER}\n7,1,9.9,2020-01-01,Pago\n")
    Delivery(spark, tmp_path).register_views()
    orphan_payments_sql = (
        "SELECT pagamento_id FROM pagamentos ANTI JOIN apolices USING (apolice_id)"
    )
    assert collect_tuples(spark.sql(orphan_payments_sql)) == [(7,)]


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="apolices.csv"):
        Delivery(spark, tmp_path).lines(schema.POLICIES)


def test_large_archived_file_is_restored_as_part_files_with_headers(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(delivery, "LINES_PER_PART", 10)
    numbered_lines = [
        (n, n, HEADER if n == 1 else f"{n},,,,a\r\nb%0A") for n in range(1, 35)
    ]
    rows = make_rows(
        "linha_id numero texto",
        *numbered_lines,
        tabela="pagamentos",
        arquivo='a,"b".csv',
    )
    archive_df = make_dataframe(spark, schema.CSV_LINES, rows).coalesce(1)
    parsed_df = parse_payments(restore_delivery(archive_df, folder=tmp_path))
    part_files = list((tmp_path / "pagamentos").glob("part-*"))
    assert [path.read_text().splitlines()[0] for path in part_files] == [
        f"arquivo,{HEADER}"
    ] * 4
    assert (
        collect_tuples(select_valid_records(parsed_df), "arquivo", "status")
        == [('a,"b".csv', "a\r\nb%0A")] * 33
    )
    assert select_rejected_lines(parsed_df, schema.PAYMENTS).isEmpty()


def test_restore_compacts_small_files(spark):
    archive_df = spark.range(20_000, numPartitions=2).selectExpr(
        "'pagamentos' AS tabela",
        "id || '.csv' AS arquivo",
        "2 AS numero",
        "id || ',,,,' AS texto",
    )
    parsed_df = parse_payments(restore_delivery(archive_df, [schema.PAYMENTS]))
    assert len(parsed_df.inputFiles()) == 2
    assert (
        select_valid_records(parsed_df)
        .filter("arquivo = pagamento_id || '.csv'")
        .count()
        == 20_000
    )
