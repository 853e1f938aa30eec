"""Exact top-k search by inner product, for query sets of any size.

Queries are hash-partitioned into blocks and candidates into shards. Each task runs a tiled matrix
multiplication of one block by one shard and selects each query's top k without a full sort. A tree
aggregation then merges the partial results, which bounds the number of lists a task handles per
query. Nothing is broadcast.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.llm.workers import ship_library_to_executors

BLOCK_COMPONENTS = 2**20
FAN_IN = 16

_TILE_SCORES = 2**20
_MIN_WIDTH = 16
_INT64_LIMITS = np.iinfo(np.int64)


def quantise(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null unless all components are finite."""

    def is_finite(x: Column) -> Column:
        return F.coalesce(F.abs(x) < math.inf, F.lit(False))

    quantised = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(F.forall(vector, is_finite), quantised)


def _to_padded_matrix(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a zero-padded matrix."""
    rows = rows.sort_by("id")
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros((len(rows), width), np.int64)
    value_mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    return rows["id"].to_numpy(), matrix


def _choose_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that represents all inner products of the rows exactly."""
    max_magnitudes = (
        max(int(side.max(initial=0)), -int(side.min(initial=0)))
        for side in (left, right)
    )
    bound = math.prod(max_magnitudes) * left.shape[1]
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else object


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each row's ``count`` highest scores, breaking ties by lowest index."""
    thresholds = np.partition(scores, -count, axis=1)[:, -count]
    row, column = np.nonzero(scores >= thresholds[:, None])
    order = np.lexsort((column, scores[row, column] == thresholds[row], row))
    return column[order][
        np.searchsorted(row, np.arange(len(scores)))[:, None] + np.arange(count)
    ]


def _compute_top_k_hits(
    block: pa.Table, shard: pa.Table, count: int, width: int
) -> pa.Table:
    (query_ids, queries), (candidate_ids, candidates) = _to_padded_matrix(
        block, width
    ), _to_padded_matrix(shard, width)
    count = min(count, len(candidate_ids))
    dtype = _choose_exact_dtype(queries, candidates)
    queries = queries.astype(dtype)
    candidates = candidates.astype(dtype)
    top_ids, top_scores = np.zeros((2, len(queries), count), np.int64)
    tile_rows = max(1, _TILE_SCORES // max(len(candidate_ids), 1))
    for start in range(0, len(queries) if count else 0, tile_rows):
        scores = queries[start : start + tile_rows] @ candidates.T
        if dtype is object:
            scores = np.clip(scores, _INT64_LIMITS.min, _INT64_LIMITS.max).astype(
                np.int64
            )
        top_indices = _top_k_indices(scores, count)
        top_ids[start : start + tile_rows] = candidate_ids[top_indices]
        top_scores[start : start + tile_rows] = np.take_along_axis(
            scores, top_indices, axis=1
        )
    hits = pa.StructArray.from_arrays(
        [~top_scores.ravel(), top_ids.ravel()], ["inverse", "id"]
    )
    offsets = np.arange(len(queries) + 1, dtype=np.int32) * count
    return pa.table(
        {"query_id": query_ids, "hits": pa.ListArray.from_arrays(offsets, hits)}
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(F.col("id").cast("long"), F.col("vector").cast("array<long>"))
    return vectors.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _partition_and_replicate(
    rows: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
):
    """Deduplicate and hash-partition by id, then replicate for each partition of the other side."""
    deduplicated = rows.groupBy("id").agg(F.max("vector").alias("vector"))
    group_keys = {
        partition_col: F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int"),
        replica_col: F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))),
    }
    return deduplicated.withColumns(group_keys).groupBy("block", "shard")


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``id`` and ``score`` for each query's top ``k`` hits.

    Both inputs have an ``id`` and an integer ``vector``; see :func:`quantise`. Ties are broken by
    smallest id, and a query with fewer than ``k`` candidates returns them all. ``exclude_self``
    skips the candidate with the query's own id. Each block or shard holds about
    ``block_components`` vector components.

    Rows with a null id, vector or component are dropped. Duplicate ids are deduplicated by keeping
    the maximum vector. Short vectors are zero-padded, and scores are clamped to the int64 range.
    Other columns are not read.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    ]
    width = max(_MIN_WIDTH, *(max_length or 0 for _, max_length in shapes))
    num_blocks, num_shards = (
        max(1, math.ceil(num_rows * width / block_components)) for num_rows, _ in shapes
    )
    count = k + exclude_self

    ship_library_to_executors(queries.sparkSession)
    compute_hits = partial(_compute_top_k_hits, count=count, width=width)
    hit_lists = (
        _partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            _partition_and_replicate(
                candidates, "shard", num_shards, "block", num_blocks
            )
        )
        .applyInArrow(
            lambda key, block, shard: compute_hits(block, shard).append_column(
                "branch", pa.repeat(key[1], len(block))
            ),
            "query_id long, hits array<struct<inverse:long,id:long>>, branch int",
        )
    )
    # Each hit stores the bitwise NOT of its score, so an ascending sort puts the highest first.
    merged_hits = F.slice(
        F.sort_array(F.flatten(F.collect_list("hits"))), 1, count
    ).alias("hits")
    while num_shards > 1:
        parent = F.floor(F.col("branch") / FAN_IN).alias("branch")
        hit_lists = hit_lists.groupBy("query_id", parent).agg(merged_hits)
        num_shards = math.ceil(num_shards / FAN_IN)

    hits = F.sort_array("hits")
    if exclude_self:
        hits = F.filter(hits, lambda hit: hit["id"] != F.col("query_id"))
    ranked_hits = hit_lists.select(
        "query_id", F.posexplode(F.slice(hits, 1, k)).alias("index", "hit")
    )
    rank = F.col("index") + 1
    score = F.bitwise_not("hit.inverse")
    return ranked_hits.select(
        "query_id", rank.alias("rank"), "hit.id", score.alias("score")
    )
