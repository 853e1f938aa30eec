"""Exact token counts in a single map-side pass, using a two-tier cache.

The first tier is a fixed-size broadcast hash table of token counts for frequent pre-tokens. Misses
fall back to the Python worker's cache, and then to the tokenizer. Pre-tokens are never shuffled,
and the cache contents affect only performance, not results.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.llm.arrays import (
    sizes_to_offsets,
    rebatch_by_text_size,
    to_utf8_buffers,
    sliding_uint64_view,
)
from coverbook.llm.columns import empty_if_null
from coverbook.llm.tokenizing import (
    BATCH_BYTES,
    CachingEncoder,
    broadcast_tokenizer,
    worker_encoder,
)
from coverbook.llm.workers import Batches, map_batches, sample_excerpts

TABLE_BITS = 18
SAMPLED_EXCERPTS = 4096

_KEY_BYTES = 15
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_cache_keys(
    pre_tokens: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pre-token's hash slot and two uint64s packing its first 15 bytes and size."""
    data, offsets = to_utf8_buffers(pre_tokens)
    words = sliding_uint64_view(np.pad(data, (0, _KEY_BYTES + 1)))
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    head = words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    tail = (
        words[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
        | sizes.astype(np.uint64) << 56
    )
    slots = (head + tail * 0xBF58476D1CE4E5B9) * 0x9E3779B97F4A7C15 >> (64 - TABLE_BITS)
    return slots.view(np.int64), head, tail


@dataclass(frozen=True)
class LengthTable:
    """Hash table of token counts for short pre-tokens, using 17 bytes per slot.

    Keys are stored in full, so hash collisions cannot produce false hits.
    """

    heads: np.ndarray
    tails: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_frequent(cls, texts: pa.Array, encoder: CachingEncoder) -> "LengthTable":
        """Build a table of pre-tokens seen at least twice. Collisions keep the most frequent."""
        distinct, counts = encoder.pre_tokens(texts)[0].value_counts().flatten()
        counts = counts.to_numpy()
        eligible = np.flatnonzero(
            (counts > 1) & (np.diff(to_utf8_buffers(distinct)[1]) <= _KEY_BYTES)
        )
        ranked = distinct.take(eligible[np.argsort(-counts[eligible], kind="stable")])
        slots, heads, tails = _build_cache_keys(ranked)
        used_slots, first_indices = np.unique(slots, return_index=True)
        table = cls(
            *(
                np.zeros(2**TABLE_BITS, dtype)
                for dtype in (np.uint64, np.uint64, np.uint8)
            )
        )
        table.heads[used_slots], table.tails[used_slots] = (
            heads[first_indices],
            tails[first_indices],
        )
        table.lengths[used_slots] = encoder.lengths(ranked.take(first_indices))
        return table

    def find(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        slots, heads, tails = _build_cache_keys(pre_tokens)
        is_hit = (self.heads[slots] == heads) & (self.tails[slots] == tails)
        return np.where(is_hit, self.lengths[slots], np.int64(-1))


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, given a BPE tokenizer JSON file.

    Counts match the ``tokenizers`` library with no truncation and no special tokens added. A
    special token that appears literally in a text counts as that token. Null text is treated as
    empty and has no tokens. Duplicate rows and null IDs are preserved; other columns are not read.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("long"), empty_if_null("text").alias("text")
    )
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)
    sample = sample_excerpts(texts, SAMPLED_EXCERPTS)
    length_table = LengthTable.of_frequent(
        sample, CachingEncoder(tokenizer_broadcast.value)
    )
    table_broadcast = spark.sparkContext.broadcast(length_table)

    def count_partition_tokens(batches: Batches) -> Batches:
        encoder = worker_encoder(tokenizer_broadcast.value)
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            pre_tokens, offsets = encoder.pre_tokens(batch["text"])
            lengths = table_broadcast.value.find(pre_tokens)
            misses = np.flatnonzero(lengths < 0)
            lengths[misses] = encoder.lengths(pre_tokens.take(misses))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(to_utf8_buffers(batch["text"])[1]),
                    "n_tokens": np.diff(sizes_to_offsets(lengths)[offsets]),
                }
            )

    return map_batches(
        texts, count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
