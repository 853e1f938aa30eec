"""Near-duplicate clustering with ProbMinHash, LSH banding and exact verification.

1. Compute a signature per document and split it into bands. Exact duplicates are reduced to one
   representative.
2. Group documents that share a band under that bucket's lowest id. Each candidate group is
   verified in one task, which returns one label per document rather than a list of pairs.
3. Split groups too large for one task into blocks, and replicate a small set of anchor documents
   (the panel) to every block. Large clusters connect through the panel in linear time.
4. Find the remaining cross-block candidates with exact prefix filtering: they must share one of
   their rarest shingles, which excludes documents that only have a passage in common. The few
   that remain are compared, in tiles, with the documents they are not yet connected to.
5. Merge the labels into connected components by star contraction.

Bucket sizes are not capped, so the only missed pairs are those that share no band.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from coverbook.llm.arrays import rebatch_by_text_size, to_python_strings
from coverbook.llm.columns import empty_if_null
from coverbook.llm.shingles import (
    Shingles,
    compute_band_keys,
    select_rarest_prefixes,
    cluster_similar_texts,
)
from coverbook.llm.workers import Batches, map_batches
from coverbook.operators.graphs import connected_components
from coverbook.operators.skew import salted_join
from coverbook.sources.scratch import staged

# Fixed overhead added to each document's shingle count, which also bounds the documents per block.
_BASE_LOAD = 1000
_PANELS_PER_BLOCK = 16
_BATCH_BYTES = 2**18
_OUTPUT_ROWS = 4096
_SKETCH_SCHEMA = "doc_id long, version long, digest binary, load long, keys array<long>"
_VERIFICATION_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "label": pa.int64(), "keys": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. The default bands miss 3 in a million pairs at similarity 0.8."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 5
    block_load: int = 2**18
    """Approximate number of shingles verified at once. Does not affect what counts as a match."""


def _compute_sketches(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        shingle_sets = [
            Shingles.of(text, similarity.shingle_words)
            for text in to_python_strings(batch["text"])
        ]
        band_keys = compute_band_keys(
            shingle_sets, similarity.bands, similarity.rows_per_band
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "digest": [
                    xxh3_128_digest(b"".join(map(np.ndarray.tobytes, s)))
                    for s in shingle_sets
                ],
                "load": [len(shingles.keys) + _BASE_LOAD for shingles in shingle_sets],
                "keys": list(band_keys),
            }
        )


def _build_candidate_groups(keyed_docs: DataFrame) -> DataFrame:
    """Return one row per document and ``leader``, the lowest label in one of its buckets.

    Buckets with a single label have nothing to merge and are skipped. Both sides of the join are
    materialized, so Spark can split a skewed bucket.
    """
    entries = keyed_docs.select("doc_id", "label", F.explode("keys").alias("key"))
    leaders = (
        entries.groupBy("key")
        .agg(F.min("label").alias("leader"), F.max("label").alias("last"))
        .filter(F.col("leader") < F.col("last"))
    )
    joined = entries.join(staged(leaders.drop("last")), "key")
    return joined.select("leader", "doc_id", "label").distinct()


def _verify_block(rows: list[dict], similarity: SimilarityConfig) -> Iterator[dict]:
    """Label each document in a block with its cluster's representative, preferring panel members."""
    rows.sort(key=lambda row: (not row["on_panel"], row["doc_id"]))
    shingle_sets = [Shingles.of(row["text"], similarity.shingle_words) for row in rows]
    cluster_roots = cluster_similar_texts(
        shingle_sets, range(len(rows)), similarity.threshold
    )
    prefixes = [None] * len(rows)
    if rows[0]["blocks"] > 1:
        panel = [
            shingles for shingles, row in zip(shingle_sets, rows) if row["on_panel"]
        ]
        prefixes = select_rarest_prefixes(shingle_sets, panel, similarity.threshold)
    for row, root, keys in zip(rows, cluster_roots, prefixes):
        yield {"doc_id": row["doc_id"], "label": rows[root]["doc_id"], "keys": keys}


def _verify_tile(rows: list[dict], similarity: SimilarityConfig) -> Iterator[dict]:
    """Yield an edge for each label that merges into a lower one."""
    shingle_sets = [Shingles.of(row["text"], similarity.shingle_words) for row in rows]
    labels = [row["label"] for row in rows]
    for old_label, new_label in set(
        zip(
            labels,
            cluster_similar_texts(shingle_sets, labels, similarity.threshold).tolist(),
        )
    ):
        if old_label != new_label:
            yield {"doc_id": old_label, "label": new_label}


def _verify_units(
    assignments: DataFrame, verify, similarity: SimilarityConfig
) -> DataFrame:
    """Apply ``verify`` to the rows of each ``unit``."""

    def verify_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in rebatch_by_text_size(batches, _BATCH_BYTES)
        )
        results = []
        for _, unit_rows in groupby(rows, itemgetter("unit")):
            results += verify(list(unit_rows), similarity)
            if len(results) >= _OUTPUT_ROWS:
                yield pa.RecordBatch.from_pylist(results, _VERIFICATION_SCHEMA)
                results = []
        yield pa.RecordBatch.from_pylist(results, _VERIFICATION_SCHEMA)

    partitioned = assignments.repartition("unit").sortWithinPartitions("unit")
    return map_batches(
        partitioned, verify_partition, "doc_id long, label long, keys array<long>"
    )


def _draw(salt: str, num_buckets: Column | str) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "leader", "doc_id"), num_buckets)


def _assign_blocks(members: DataFrame, texts: DataFrame, block_load: int) -> DataFrame:
    """Assign each member to one block of its group, replicating panel members to every block."""
    member_loads = members.join(texts.drop("text"), "doc_id")
    group_sizes = member_loads.groupBy("leader").agg(
        F.ceil(F.sum("load") / block_load).alias("blocks")
    )
    num_blocks = F.col("blocks")
    is_sampled = _draw("panel", num_blocks * _PANELS_PER_BLOCK) == 0
    on_panel = is_sampled | (F.col("doc_id") == F.col("leader"))
    all_blocks = F.sequence(F.lit(0), num_blocks - 1)
    block = F.explode(
        F.when(on_panel, all_blocks).otherwise(F.array(_draw("block", num_blocks)))
    )
    assignments = (
        members.join(staged(group_sizes), "leader")
        .join(texts, "doc_id")
        .withColumn("block", block)
    )
    unit = F.struct("leader", "block").alias("unit")
    return assignments.select(
        unit, "blocks", on_panel.alias("on_panel"), "doc_id", "text"
    )


def _assign_tiles(members: DataFrame, texts: DataFrame, block_load: int) -> DataFrame:
    """Assign members to tiles (pairs of blocks) for cross-block comparison.

    Each block outside the group's largest cluster is paired with every other block in the group.
    Blocks of the largest cluster need not be compared with each other.
    """
    member_loads = members.join(texts.drop("text"), "doc_id")
    cluster_loads = member_loads.groupBy("leader", "label").agg(
        F.sum("load").alias("load")
    )
    group_sizes = cluster_loads.groupBy("leader").agg(
        F.max(F.struct("load", "label"))["label"].alias("main"),
        F.ceil((F.sum("load") - F.max("load")) / block_load).alias("stray_blocks"),
        F.ceil(F.max("load") / block_load).alias("main_blocks"),
    )
    num_minor_blocks = F.col("stray_blocks")
    in_minor_cluster = F.col("label") != F.col("main")
    own_block = F.when(in_minor_cluster, _draw("tile", num_minor_blocks)).otherwise(
        num_minor_blocks + _draw("tile", "main_blocks")
    )
    paired_blocks = F.sequence(
        F.lit(0),
        num_minor_blocks
        + F.when(in_minor_cluster, F.col("main_blocks")).otherwise(0)
        - 1,
    )
    joined = members.join(staged(group_sizes), "leader").join(texts, "doc_id")
    tile = F.least(own_block, "other").alias("low"), F.greatest(
        own_block, "other"
    ).alias("high")
    return joined.withColumn(
        "other", F.explode(F.array_remove(paired_blocks, own_block))
    ).select(F.struct("leader", *tile).alias("unit"), "label", "text")


def _find_duplicate_edges(
    documents: DataFrame, unique_sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges to connect all near-duplicates that share a band."""
    members = staged(
        _build_candidate_groups(unique_sketches.withColumn("label", F.col("doc_id")))
    )
    loads = unique_sketches.select("doc_id", "version", "load").join(
        members, "doc_id", "left_semi"
    )
    texts = staged(
        documents.join(loads, ["doc_id", "version"]).distinct().drop("version")
    )
    blocks = _assign_blocks(members, texts, similarity.block_load)
    labels = staged(_verify_units(blocks, _verify_block, similarity))

    multi_block_labels = labels.dropna(subset="keys")
    if not multi_block_labels.isEmpty():
        prefixes = multi_block_labels.groupBy("doc_id").agg(
            F.min("label").alias("label"),
            F.array_distinct(F.flatten(F.collect_list("keys"))).alias("keys"),
        )
        tiles = _assign_tiles(
            staged(_build_candidate_groups(prefixes)), texts, similarity.block_load
        )
        labels = labels.union(_verify_units(tiles, _verify_tile, similarity))
    return labels.filter(F.col("doc_id") != F.col("label")).select(
        F.greatest("doc_id", "label").alias("node"),
        F.least("doc_id", "label").alias("lower"),
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(empty_if_null("text"))


def _document_key_columns() -> list[Column]:
    """Return ``doc_id`` and a ``version`` hash that distinguishes texts with the same id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(_valid_utf8_text()).alias("version"),
    ]


def _deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, ordered by the remaining columns."""
    min_row = F.min(F.struct(*rows.drop(key).columns)).alias("lowest")
    return rows.groupBy(key).agg(min_row).select(key, "lowest.*")


def _cluster_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` and the ``version`` used for clustering."""
    rows = documents.select(
        *_document_key_columns(), _valid_utf8_text().alias("text")
    ).dropna(subset="doc_id")
    sketch_batches = partial(_compute_sketches, similarity=similarity)
    sketches = staged(
        _deduplicate_by_key(map_batches(rows, sketch_batches, _SKETCH_SCHEMA), "doc_id")
    )
    unique_sketches = staged(_deduplicate_by_key(sketches, "digest"))
    roots = connected_components(
        _find_duplicate_edges(rows, unique_sketches, similarity)
    )
    clusters_by_digest = unique_sketches.join(
        roots, F.col("doc_id") == F.col("node"), "left"
    ).select("digest", F.coalesce("root", "doc_id").alias("class_id"))
    return salted_join(
        sketches.select("doc_id", "version", "digest"), clusters_by_digest, "digest"
    )


def find_duplicate_clusters(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id`` and ``class_id``, the lowest id in its cluster.

    Clusters are the connected components of pairs whose weighted shingles have a probability
    Jaccard similarity of at least the threshold. Case and whitespace type are ignored. A text with
    too few words is a single shingle, so all null and empty texts form one cluster. Rows that share
    an id are treated as one document, using the text with the lowest hash. Rows with a null id are
    dropped, and other columns are not read.
    """
    return _cluster_documents(documents, similarity).select("doc_id", "class_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, from the document with the lowest id, with all its columns.

    The retained row holds the text used for clustering. Ties are broken by the other columns, so
    the result does not depend on input order.
    """
    representatives = _cluster_documents(documents, similarity).filter(
        "doc_id = class_id"
    )
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return (
        documents.select(*_document_key_columns(), F.struct("*").alias("row"))
        .groupBy("doc_id", "version")
        .agg(F.min_by("row", tiebreaker).alias("row"))
        .join(representatives, ["doc_id", "version"], "left_semi")
        .select("row.*")
    )
