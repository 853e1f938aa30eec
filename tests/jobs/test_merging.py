import pytest

from coverbook import schema
from coverbook.jobs import merging, queries
from coverbook.sources.book import Book
from tests.support import (
    Interrupted,
    assert_matches_reference_sql,
    make_dataframe,
    interrupt_after_write,
    make_rows,
    collect_tuples,
)

MERGE_CASES = {
    queries.policies_upsert: (
        merging.merge_policy_changes,
        schema.POLICIES,
        schema.POLICY_CHANGES,
    ),
    queries.claims_upsert_restatement: (
        merging.merge_claim_changes,
        schema.CLAIMS,
        schema.CLAIM_CHANGES,
    ),
}


@pytest.mark.parametrize("query", MERGE_CASES)
def test_merge_handles_out_of_order_and_replayed_changes(
    spark, odd_book, tmp_path, query
):
    merge, *tables = MERGE_CASES[query]
    snapshot, changes = map(Book(spark, odd_book).table, tables)
    merge(snapshot, changes.filter("month(recebido_em) >= 5"), tmp_path, batches=1)
    merged = merge(
        snapshot, changes.filter("month(recebido_em) < 5"), tmp_path, batches=1
    )
    assert_matches_reference_sql(merged, query, odd_book)
    assert_matches_reference_sql(
        merge(snapshot, changes, tmp_path, batches=2), query, odd_book
    )


def test_merges_late_row_with_same_arrival_time(spark, tmp_path):
    common_fields = {
        "operacao": "I",
        "alterado_em": "2024-02-01",
        "recebido_em": "2024-02-02",
    }
    changes = make_rows("movimento_id apolice_id", (1, 10), (2, 20), **common_fields)
    for available_changes in (changes[:1], changes):
        feed = make_dataframe(spark, schema.POLICY_CHANGES, available_changes)
        merged = merging.merge_policy_changes(
            make_dataframe(spark, schema.POLICIES), feed, tmp_path
        )
    assert sorted(collect_tuples(merged, "apolice_id")) == [(10,), (20,)]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.policies_upsert, schema.POLICIES),
        (queries.claims_upsert_restatement, schema.CLAIMS),
        (queries.claims_upsert_restatement, merging.MONTHLY_TOTALS_TABLE),
    ],
)
def test_restart_after_any_table_write_applies_changes_exactly_once(
    spark, odd_book, tmp_path, monkeypatch, query, table
):
    interrupt_after_write(monkeypatch, f"/{table}/", times=2)
    with pytest.raises(Interrupted):
        query(spark, odd_book, tmp_path)
    assert_matches_reference_sql(query(spark, odd_book, tmp_path), query, odd_book)
