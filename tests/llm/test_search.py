import math

import numpy as np
import pytest

from coverbook.catalog import get_query_sql
from coverbook.llm import queries, search
from coverbook.llm.search import quantise, top_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, column, run_sql, collect_tuples


def make_vectors(spark, rows):
    return spark.createDataFrame(rows, "id long, vector array<long>")


def brute_force_search(query_rows, rows, k):
    results = []
    for query_id, query in query_rows:
        scored = [
            (-sum(x * y for x, y in zip(query, v)), vector_id)
            for vector_id, v in rows
            if vector_id != query_id
        ]
        results += [
            (query_id, rank, vector_id, -neg_score)
            for rank, (neg_score, vector_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("largest", "block_components"), [(1, 500), (10**4, 2**20), (10**9, 3_000)]
)
def test_results_match_brute_force_with_ties_and_varying_block_sizes(
    spark, monkeypatch, largest, block_components
):
    monkeypatch.setattr(search, "FAN_IN", 3)
    vectors = np.random.default_rng(0).integers(-largest, largest + 1, (300, 4))
    rows = list(enumerate(vectors.tolist(), -150))
    neighbours_df = top_inner_products(
        make_vectors(spark, rows[::4]),
        make_vectors(spark, rows),
        7,
        block_components=block_components,
    )
    assert_same_rows(
        collect_tuples(neighbours_df), brute_force_search(rows[::4], rows, 7)
    )


def test_handles_nulls_duplicates_ragged_vectors_and_overflow(spark):
    rows = [
        (1, [2, 3]),
        (2, [5]),
        (2, [5]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9]),
        (6, [2**62]),
    ]
    df = with_conflicting_columns(make_vectors(spark, rows), "block", "score")
    assert sorted(
        collect_tuples(top_inner_products(df.filter("id IN (1, 4)"), df, 9, False))
    ) == [
        (1, 1, 6, 2**63 - 1),
        (1, 2, 1, 13),
        (1, 3, 2, 10),
        (1, 4, 3, 0),
    ]


@pytest.mark.parametrize(
    ("asked", "rows"), [([], []), ([(1, [1])], []), ([], [(1, [1])])]
)
def test_empty_queries_or_corpus_return_no_results(spark, asked, rows):
    assert (
        top_inner_products(
            make_vectors(spark, asked), make_vectors(spark, rows), 3
        ).collect()
        == []
    )


def test_only_finite_vectors_are_quantised(spark):
    rows = [([0.5, -0.001],), ([math.nan],), ([1.0, -math.inf],), ([None],), (None,)]
    df = spark.createDataFrame(rows, "embedding array<float>")
    assert column(df, quantise("embedding", 64)) == [[32, -1], None, None, None, None]


def test_nearest_neighbours_matches_reference_sql(spark, sample_book):
    view_sql = f"CREATE VIEW embeddings AS FROM '{sample_book}/embeddings.parquet';"
    expected_columns, expected_rows = run_sql(
        sample_book, view_sql + get_query_sql(queries.nearest_neighbours)
    )
    neighbours_df = queries.nearest_neighbours(spark, sample_book)
    assert neighbours_df.columns == expected_columns
    assert_same_rows(collect_tuples(neighbours_df), expected_rows)
