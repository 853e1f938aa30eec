"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A window is a substring of ``length`` bytes within one document. Corpus suffixes are partitioned by
their window's anchor, so identical windows always land in the same partition:

1. Split documents into segments of windows that share an anchor. A segment with a unique anchor
   cannot contain a repeat, so its text is filtered out.
2. Shuffle the remaining segments by anchor, deduplicate them and group them into blocks of bounded
   size. Transform each shard of a block independently, then merge the BWTs. Common prefix lengths
   in the merged order identify intervals of identical windows, each with one first occurrence.
3. Remove from each document the candidate windows that are not first occurrences.

Hashes only determine which windows are compared. Equality is checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverbook.llm import bwt
from coverbook.llm.anchors import Anchoring, Segments
from coverbook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    rebatch_by_text_size,
    iter_bounded_slices,
    concat_ranges,
    run_start_mask,
    to_utf8_buffers,
)
from coverbook.llm.columns import empty_if_null
from coverbook.llm.workers import Batches, map_batches, sample_excerpts

REPEAT_BYTES = 100
MIN_LENGTH, MAX_LENGTH = 8, 4096
SAMPLED_EXCERPTS = 2048
BLOCK_BYTES = 3 * bwt.MAX_SHARD_SYMBOLS

_BATCH_BYTES = 2**20


def _copy_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return to_binary_array(data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))


def _extract_anchors(batches: Batches, anchoring: Broadcast) -> Batches:
    """Yield each segment's anchor, skipping common anchors because they need no counting."""
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        segments = anchoring.value.segments(*to_utf8_buffers(batch["text"]))
        anchors = {
            "anchor": segments.anchor,
            "doc_id": batch["doc_id"].take(segments.text),
        }
        yield pa.record_batch(anchors).filter(~segments.common)


def _find_recurring_anchors(texts: DataFrame, anchoring: Broadcast) -> DataFrame:
    """Return each document's anchors that occur in more than one segment of the corpus."""
    return (
        map_batches(
            texts,
            partial(_extract_anchors, anchoring=anchoring),
            "anchor long, doc_id long",
        )
        .withColumn("segments", F.count("*").over(Window.partitionBy("anchor")))
        .filter(F.col("segments") > 1)
        .groupBy("doc_id")
        .agg(F.collect_list("anchor").alias("recurring"))
    )


def _find_candidate_segments(batch: pa.RecordBatch, anchoring: Anchoring) -> Segments:
    """Return the segments that may contain a repeated window.

    Recomputing the segments is cheaper than shuffling them.
    """
    segments = anchoring.segments(*to_utf8_buffers(batch["text"]))
    is_recurring = pc.is_in(segments.anchor, value_set=batch["recurring"].flatten())
    is_candidate = (
        is_recurring.to_numpy(zero_copy_only=False)
        | segments.common
        | segments.periodic
    )
    return Segments(*(field[is_candidate] for field in segments))


def _extract_segment_bytes(batches: Batches, anchoring: Broadcast) -> Batches:
    """Yield candidate segments and their bytes, keeping only the earliest duplicate per batch."""
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        data, offsets = to_utf8_buffers(batch["text"])
        text_idx, start, end, anchor, *_ = _find_candidate_segments(
            batch, anchoring.value
        )
        doc_id = batch["doc_id"].to_numpy()[text_idx]
        sizes = end - start + anchoring.value.length - 1
        locations = pa.record_batch(
            {"anchor": anchor, "doc_id": doc_id, "start": start.astype("i4")}
        )
        for chunk in iter_bounded_slices(sizes_to_offsets(sizes), 2 * _BATCH_BYTES):
            content = _copy_byte_ranges(
                data, offsets[text_idx[chunk]] + start[chunk], sizes[chunk]
            )
            content_ids = content.dictionary_encode().indices.to_numpy()
            order = np.lexsort((start[chunk], doc_id[chunk], content_ids))
            segments = locations[chunk].append_column("content", content)
            yield segments.take(order[run_start_mask(content_ids[order])])


def _iter_anchor_blocks(
    batches: Batches, size: int
) -> Iterator[tuple[pa.RecordBatch, int | None]]:
    """Group anchor-sorted segments into blocks of about ``size`` bytes, on anchor boundaries.

    An anchor too large for one block is split, and is yielded alongside each block it spans.
    """
    pending, split_anchor = None, None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while (
            max_rows := next(
                iter_bounded_slices(to_utf8_buffers(pending["content"])[1], size)
            ).stop
        ) < len(pending):
            anchors = pending["anchor"].to_numpy()
            anchor_boundary = int(np.searchsorted(anchors, anchors[max_rows]))
            if not anchor_boundary:
                split_anchor = anchors[0]
            yield pending[: anchor_boundary or max_rows], split_anchor
            pending = pending[anchor_boundary or max_rows :]
    if pending is not None:
        yield pending, split_anchor


def find_first_occurrences(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start offsets of each window's first occurrence in concatenated strings."""
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    symbol_offsets = offsets + np.arange(len(offsets))
    transforms, suffix_arrays = [], []
    for shard in iter_bounded_slices(symbol_offsets, bwt.MAX_SHARD_SYMBOLS):
        last_column, suffix_array = bwt.transform(
            symbols[symbol_offsets[shard.start] : symbol_offsets[shard.stop]]
        )
        transforms.append(last_column)
        suffix_arrays.append(suffix_array + symbol_offsets[shard.start])
    merged = bwt.merge(transforms, length)

    window_counts = np.diff(offsets) - length + 1
    start_by_symbol = np.full(len(symbols), -1)
    start_by_symbol[concat_ranges(symbol_offsets[:-1], window_counts)] = concat_ranges(
        offsets[:-1], window_counts
    )
    start_by_row = start_by_symbol[np.concatenate(suffix_arrays)]
    rows = merged.interleave[start_by_row[merged.interleave] >= 0]
    is_interval_start = np.append(
        True, merged.common_prefixes(rows[:-1], rows[1:]) < length
    )
    return np.sort(
        np.minimum.reduceat(start_by_row[rows], np.flatnonzero(is_interval_start))
    )


def _find_first_runs_by_block(
    batches: Batches, length: int, block_bytes: int
) -> Batches:
    """Yield runs of consecutive windows that are first occurrences within their block.

    Windows of a split anchor are emitted individually, with their bytes in ``window``.
    """
    for block, split_anchor in _iter_anchor_blocks(batches, block_bytes):
        block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = to_utf8_buffers(block["content"])
        first_offsets = find_first_occurrences(data, offsets, length)
        segment_idx = np.searchsorted(offsets, first_offsets, "right") - 1
        is_split = (block["anchor"].to_numpy() == split_anchor)[segment_idx]
        run_starts = np.flatnonzero(
            run_start_mask(first_offsets - np.arange(len(first_offsets))) | is_split
        )
        run_lengths = np.diff(run_starts, append=len(first_offsets))
        first_offsets = first_offsets[run_starts]
        segment_idx = segment_idx[run_starts]
        is_split = is_split[run_starts]
        start = (
            block["start"].to_numpy()[segment_idx]
            + first_offsets
            - offsets[segment_idx]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(segment_idx),
                "start": start.astype(np.int32),
                "end": (start + run_lengths).astype(np.int32),
                "window": pc.if_else(
                    is_split,
                    _copy_byte_ranges(data, first_offsets, is_split * length),
                    None,
                ),
            }
        )


def _find_first_runs_by_document(
    anchored_texts: DataFrame, anchoring: Broadcast, block_bytes: int
) -> DataFrame:
    """Return each document's runs of candidate windows that are first occurrences in the corpus."""
    segments = map_batches(
        anchored_texts,
        partial(_extract_segment_bytes, anchoring=anchoring),
        "anchor long, doc_id long, start int, content binary",
    )
    distinct_segments = (
        segments.repartition("anchor")
        .groupBy("anchor", "content")
        .agg(F.min(F.struct("doc_id", "start")).alias("place"))
        .select("anchor", "content", "place.*")
        .sortWithinPartitions("anchor")
    )
    runs = map_batches(
        distinct_segments,
        partial(
            _find_first_runs_by_block,
            length=anchoring.value.length,
            block_bytes=block_bytes,
        ),
        "doc_id long, start int, end int, window binary",
    )
    run = F.struct("doc_id", "start", "end")
    grouped_runs = runs.groupBy(
        "window", F.when(F.col("window").isNull(), run).alias("alone")
    )
    return (
        grouped_runs.agg(F.min(run).alias("run"))
        .groupBy("run.doc_id")
        .agg(F.collect_list(F.struct("run.start", "run.end")).alias("firsts"))
    )


def _find_repeated_windows(
    batch: pa.RecordBatch, row_offsets: np.ndarray, anchoring: Anchoring
):
    """Return runs of candidate windows that are not first occurrences, shifted by row offset."""
    candidates = _find_candidate_segments(batch, anchoring)
    first_runs = batch["firsts"].flatten()
    run_row_offsets = np.repeat(
        row_offsets, batch["firsts"].value_lengths().fill_null(0).to_numpy()
    )
    endpoints = [
        row_offsets[candidates.text] + endpoint
        for endpoint in (candidates.start, candidates.end)
    ]
    endpoints += [
        run_row_offsets + endpoint.to_numpy() for endpoint in first_runs.flatten()
    ]
    # First-occurrence runs lie within the candidate ranges, so the set difference is bounded by
    # the endpoints that appear an odd number of times.
    unique_endpoints, counts = np.unique(np.concatenate(endpoints), return_counts=True)
    return unique_endpoints[counts % 2 == 1].reshape(-1, 2).T


def _remove_repeats_from_batches(batches: Batches, anchoring: Broadcast) -> Batches:
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        data, offsets = to_utf8_buffers(batch["text"])
        starts, ends = _find_repeated_windows(batch, offsets[:-1], anchoring.value)
        ends = ends + anchoring.value.length - 1
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        is_span_start = run_start_mask(text_idx) | (starts > np.roll(ends, 1))
        text_idx = text_idx[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": to_binary_array(
                    retained_bytes,
                    offsets - sizes_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def remove_repeats(
    documents: DataFrame, length: int = REPEAT_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset. Substrings never cross documents,
    may overlap, and are matched against the original input. The result has one row per document:
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte ranges, the ``kept`` bytes, and
    those bytes decoded as ``text``, where a partially removed character becomes U+FFFD.

    Null text is treated as empty. Duplicate ids are deduplicated by keeping the maximum text.
    Rows with a null id cannot be ordered and are dropped. Other columns are not read.
    """
    if not MIN_LENGTH <= length <= MAX_LENGTH:
        raise ValueError(f"Repeats must be {MIN_LENGTH} to {MAX_LENGTH} bytes long.")
    normalised = documents.select(
        F.col("doc_id").cast("long"), empty_if_null("text").alias("text")
    )
    tuned_anchoring = Anchoring.tuned_on(
        sample_excerpts(normalised, SAMPLED_EXCERPTS), length
    )
    anchoring = documents.sparkSession.sparkContext.broadcast(tuned_anchoring)
    # This is the only shuffle of full document text. All three steps reuse its output.
    texts = (
        normalised.filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    anchored_texts = texts.join(
        _find_recurring_anchors(texts, anchoring), "doc_id", "left"
    )
    deduplicated = map_batches(
        anchored_texts.join(
            _find_first_runs_by_document(anchored_texts, anchoring, block_bytes),
            "doc_id",
            "left",
        ),
        partial(_remove_repeats_from_batches, anchoring=anchoring),
        "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary",
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )
