"""Pack documents into training sequences of equal length and nearly equal cost.

With intra-document attention, a piece of n tokens has a cost with a linear and a quadratic term in
n. Full sequences can therefore differ widely in cost, and a training step waits for the most
expensive one. Pieces are assigned longest first, each to the lowest-cost sequence that fits it.

Packing runs within each input partition, in pools of bounded size. There is no shuffle, so
documents stored close together, for example after mixing, stay close together.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.llm.arrays import to_binary_array, sizes_to_offsets, rebatch_by_text_size
from coverbook.llm.columns import empty_if_null
from coverbook.llm.tokenizing import (
    BATCH_BYTES,
    CachingEncoder,
    broadcast_tokenizer,
    worker_encoder,
)
from coverbook.llm.workers import Batches, map_batches

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 0
POOL_TOKENS = 2**21

_SEQUENCES_PER_PARTITION = 2**32
_PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long,
    sequence_id long, offset long, cost double, ids binary"""


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for n tokens. A layer of width d costs about 24 d^2 n + 4 d n^2; here d is 768."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 768)

    def __call__(self, num_tokens):
        return self.linear * num_tokens + self.quadratic * num_tokens * num_tokens


def assign_to_sequences(
    sizes: Sequence[int], capacity: int, cost: AttentionCost
) -> list[tuple[int, ...]]:
    """Bin-pack documents into the minimum number of sequences.

    Returns the sorted (sequence, offset, document, start, length) of every piece. Documents are
    split at ``capacity``. A piece is split further only if it fits in no sequence, in which case it
    fills the one with the most free space. Ties go to the earlier document and earlier sequence.
    """
    pending = [
        (-min(capacity, size - start), doc_index, start)
        for doc_index, size in enumerate(sizes)
        for start in range(0, size, capacity)
    ]
    heapq.heapify(pending)
    num_sequences = -(-sum(sizes) // capacity)
    used_tokens = [0] * num_sequences
    sequence_costs = [0.0] * num_sequences
    # Piece lengths never increase, so a sequence stays eligible until it is assigned a piece.
    eligible = []
    by_free_space = [(-capacity, sequence) for sequence in range(num_sequences)]
    pieces = []
    while pending:
        neg_length, doc_index, start = heapq.heappop(pending)
        while by_free_space and by_free_space[0][0] <= neg_length:
            _, sequence = heapq.heappop(by_free_space)
            heapq.heappush(eligible, (sequence_costs[sequence], sequence))
        _, sequence = heapq.heappop(eligible or by_free_space)
        length = min(-neg_length, capacity - used_tokens[sequence])
        pieces.append((sequence, used_tokens[sequence], doc_index, start, length))
        used_tokens[sequence] += length
        sequence_costs[sequence] += cost(length)
        if used_tokens[sequence] < capacity:
            heapq.heappush(by_free_space, (used_tokens[sequence] - capacity, sequence))
        if length < -neg_length:
            heapq.heappush(pending, (neg_length + length, doc_index, start + length))
    return sorted(pieces)


def _iter_token_pools(
    batches: Batches, encoder: CachingEncoder, end_id: int, pool_tokens: int
) -> Iterator[list]:
    """Yield lists of (doc_id, token ids), flushing each once it reaches ``pool_tokens`` tokens."""
    pool, num_tokens = [], 0
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        documents = np.split(ids_with_eos, (offsets + np.arange(len(offsets)))[1:-1])
        for doc_id, document in zip(batch["doc_id"].to_pylist(), documents):
            pool.append((doc_id, document))
            num_tokens += len(document)
            if num_tokens >= pool_tokens:
                yield pool
                pool, num_tokens = [], 0
    if pool:
        yield pool


def _pack_pool(
    pool: list, first_sequence_id: int, capacity: int, cost: AttentionCost
) -> pa.RecordBatch:
    doc_ids, documents = zip(*pool)
    sizes = [len(ids) for ids in documents]
    pieces = assign_to_sequences(sizes, capacity, cost)
    ids = np.concatenate(
        [documents[index][begin : begin + size] for _, _, index, begin, size in pieces]
    )
    sequence, offset, doc_index, start, length = np.array(pieces, np.int64).T
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_index),
            "start": start,
            "length": length,
            "doc_tokens": np.array(sizes, np.int64)[doc_index],
            "sequence_id": first_sequence_id + sequence,
            "offset": offset,
            "cost": cost(length.astype(float)),
            "ids": to_binary_array(
                ids.view(np.uint8), ids.itemsize * sizes_to_offsets(length)
            ),
        }
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
    cost: AttentionCost = AttentionCost(),
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    A document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A piece
    holds ``length`` of them from ``start``, stored in ``ids`` as little-endian 32-bit integers, and
    is placed at ``offset`` in sequence ``sequence_id``. Sequence ids follow input order, with gaps
    between partitions. Each pool of about ``pool_tokens`` wastes less than one sequence of space.

    A null or empty text is encoded as just ``end_id``, and a long text spans multiple sequences.
    Every row is packed, including duplicates and null ids. Other columns are not read. Task retries
    are deterministic if rows arrive in the same order, as they do from a materialized table.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def pack_partition(batches: Batches) -> Batches:
        next_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        for pool in _iter_token_pools(
            batches, worker_encoder(tokenizer_broadcast.value), end_id, pool_tokens
        ):
            pieces = _pack_pool(pool, next_id, capacity, cost)
            next_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    texts = documents.select(
        F.col("doc_id").cast("long"), empty_if_null("text").alias("text")
    )
    return map_batches(texts, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Return one row per sequence: ``ids``, ``cost``, and its pieces' ``doc_ids`` and ``lengths``.

    A short sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    ids = F.aggregate(
        sorted_pieces["ids"],
        F.lit(b""),
        lambda acc, piece_ids: F.concat(acc, piece_ids),
    )
    padded = F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        F.when(F.bit_count(F.sum("length")) == 1, ids).otherwise(padded).alias("ids"),
        F.sum("cost").alias("cost"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def build_manifest(pieces: DataFrame) -> DataFrame:
    """Return the pieces with their token ids replaced by a checksum, ``ids_crc32``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )
