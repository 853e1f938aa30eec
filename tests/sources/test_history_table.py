from pathlib import PurePath

import pytest
from pyspark.sql import functions as F

from coverbook.sources import history_table
from coverbook.sources.history_table import HistoryTable
from tests.support import Interrupted, column, interrupt_after_write, measure_rows_read


def batch(spark, version, num_keys):
    return spark.range(num_keys, numPartitions=1).withColumn("version", F.lit(version))


def test_key_lookup_scans_few_directories_and_rows_after_fifty_batches(spark, tmp_path):
    table = HistoryTable(spark, tmp_path, "id")
    for version in range(1, 51):
        table.append(batch(spark, version, 5_000), version)
    assert table.read().count() == 250_000
    assert len({PurePath(path).parent for path in table.read().inputFiles()}) == 8
    assert len(list(tmp_path.iterdir())) == 16

    keys_df, versions = spark.range(77, 78), []
    matched_df = table.read(near=keys_df).join(keys_df, "id")
    assert (
        measure_rows_read(spark, lambda: versions.extend(column(matched_df, "version")))
        < 12_500
    )
    assert sorted(versions) == list(range(1, 51))


def test_append_is_exactly_once_despite_replays_and_failure_before_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history_table, "FAN_IN", 2)
    interrupt_after_write(monkeypatch, "00002-")
    HistoryTable(spark, tmp_path).append(batch(spark, 1, 1), 1)
    with pytest.raises(Interrupted):
        HistoryTable(spark, tmp_path).append(batch(spark, 2, 1), 2)
    previous_run_dirs = set(tmp_path.iterdir())

    table = HistoryTable(spark, tmp_path)
    for version in (2, 3, 2, 4, 4, 5, 2):
        table.append(batch(spark, version, 1), version)
    assert (table.version, sorted(column(table.read(), "version"))) == (
        5,
        [1, 2, 3, 4, 5],
    )
    assert previous_run_dirs < set(tmp_path.iterdir())


def test_lookup_with_no_keys_returns_no_rows(spark, tmp_path):
    table = HistoryTable(spark, tmp_path, "id")
    with pytest.raises(FileNotFoundError, match="Nothing has been stored"):
        table.read()
    table.append(batch(spark, 1, 10), 1)
    assert table.read(near=spark.range(0)).isEmpty()
