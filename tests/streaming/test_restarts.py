"""Check that each streaming job produces exact results after a mid-batch failure and restart."""

import pytest
from pyspark.errors import StreamingQueryException

from coverbook.catalog import discover_queries
from coverbook.schema import PAYMENTS
from coverbook.streaming import billing, queries
from tests.support import (
    assert_matches_reference_sql,
    assert_quarantined,
    list_data_files,
    interrupt_after_write,
)

FIRST_BATCH, SECOND_BATCH = "00001-", "00002-"
STREAMING_QUERIES = [
    query
    for query in discover_queries().values()
    if query.__module__ == queries.__name__
]


def list_first_batch_files(folder):
    return {
        name
        for batch_dir in folder.glob(f"*/*{FIRST_BATCH}*")
        for name in list_data_files(batch_dir)
    }


@pytest.mark.parametrize("query", STREAMING_QUERIES)
def test_job_resumes_from_checkpoint_with_exactly_once_results(
    spark, odd_book, tmp_path, monkeypatch, query
):
    interrupt_after_write(monkeypatch, SECOND_BATCH)
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        query(spark, odd_book, tmp_path)
    first_commit = tmp_path / "_checkpoint" / "commits" / "0"
    commit_mtime = first_commit.stat().st_mtime_ns
    original_files = list_first_batch_files(tmp_path)

    assert_matches_reference_sql(query(spark, odd_book, tmp_path), query, odd_book)
    assert first_commit.stat().st_mtime_ns == commit_mtime
    assert original_files and list_first_batch_files(tmp_path) <= original_files
    if query is queries.stream_csv_ingest:
        quarantine_df = billing.PaymentIngest(spark, tmp_path).quarantine.read()
        assert_quarantined(quarantine_df, odd_book, [PAYMENTS])
