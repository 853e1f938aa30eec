import pytest

from coverbook.sources import keyed_table
from coverbook.sources.keyed_table import KeyedTable
from tests.support import assert_same_rows, measure_rows_read, collect_tuples


def amounts(spark, *rows):
    values = ", ".join(f"({key}L, {amount}L)" for key, amount in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS amounts (key, amount)")


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(amounts(spark, (1, 10), (2, 20), (3, 30)), 1)
    table.upsert(amounts(spark, (2, 21), (3, 31)), 2)
    table.upsert(amounts(spark, (3, 32), (4, 42)), 5)
    reopened = KeyedTable(spark, tmp_path, ["key"])
    assert reopened.version == 5
    assert_same_rows(
        collect_tuples(reopened.read()), [(1, 10), (2, 21), (3, 32), (4, 42)]
    )
    assert_same_rows(
        collect_tuples(reopened.read(amounts(spark, (1, 0), (3, 0)))),
        [(1, 10), (3, 32)],
    )


@pytest.mark.parametrize("add", [KeyedTable.add, KeyedTable.add_to_summary])
def test_batch_replay_is_idempotent(spark, tmp_path, add):
    table = KeyedTable(spark, tmp_path, ["key"])
    for version in (1, 2, 2, 1):
        add(table, amounts(spark, (7, 5), (version, 1)), version)
    assert_same_rows(collect_tuples(table.read()), [(1, 1), (2, 1), (7, 10)])


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(amounts(spark, (1, 10)), 1)
    table.upsert(amounts(spark, (1, 11), (2, 99)), 2)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_tuples(table.read()) == [(1, 10)]
    table.upsert(amounts(spark, (1, 12)), 2)
    assert collect_tuples(table.read()) == [(1, 12)]


def test_compaction_deletes_only_stale_directories_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "UPSERTS_PER_SNAPSHOT", 2)
    KeyedTable(spark, tmp_path, ["key"]).upsert(amounts(spark, (0, 1)), 0)
    (previous_run_dir,) = tmp_path.iterdir()
    table = KeyedTable(spark, tmp_path, ["key"])
    for version in range(1, 9):
        table.add(amounts(spark, (version % 2, 1)), version)
    assert_same_rows(collect_tuples(table.read()), [(0, 5), (1, 4)])
    assert collect_tuples(table.batch(8)) == [(0, 5)]
    assert previous_run_dir.exists() and len(list(tmp_path.iterdir())) <= 5


def test_incrementing_one_key_avoids_full_table_scan(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(
        spark.range(200_000, numPartitions=2).selectExpr("id AS key", "1L AS amount"), 1
    )
    assert (
        measure_rows_read(spark, lambda: table.add(amounts(spark, (7, 5)), 2)) < 10_000
    )
    assert collect_tuples(table.read(spark.sql("SELECT 7 AS key"))) == [(7, 6)]


def test_read_before_first_batch_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been stored"):
        KeyedTable(spark, tmp_path / "new", ["key"]).read()
