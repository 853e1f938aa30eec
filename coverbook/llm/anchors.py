"""Split texts into segments so that identical byte windows get the same anchor (minimizer).

A window's anchor is its lowest-ranked n-gram (Roberts et al., "Reducing storage requirements for
biological sequence comparison", 2004), which depends only on the window's bytes. A segment is a run
of consecutive windows with the same anchor. N-grams with a high document frequency rank last, so
windows at the edge of a common passage are distributed by their surrounding text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coverbook.llm.arrays import run_start_mask, sliding_uint64_view

MAX_SEGMENT_WINDOWS = 256
MIN_COMMON_EXCERPTS = 4

_CHUNK_SIZE = 2**15
_POSITION_BITS = 17
_TABLE_BITS = 21
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Runs of consecutive windows, each given by a text index and a range of start offsets."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    common: np.ndarray
    """Whether the anchor is a common n-gram."""
    periodic: np.ndarray
    """Whether the anchor is selected at multiple positions in the segment."""


def _choose_ngram_size(length: int) -> int:
    return max(size for size in (8, 16, 32) if size <= max(8, length // 2))


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = sliding_uint64_view(data) * _HASH_MULTIPLIER
    span = 8
    hashes ^= hashes >> 32
    while span < ngram_size:
        hashes = hashes[:-span] * (_HASH_MULTIPLIER + span) + hashes[span:]
        span *= 2
    hashes *= _HASH_MULTIPLIER
    return hashes


def _hash_table_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (2**_TABLE_BITS - 1)).view(np.int64)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


@dataclass(frozen=True)
class Anchoring:
    """Anchor selection for ``length``-byte windows, using a fixed-size table of common n-grams."""

    length: int
    common: np.ndarray

    @classmethod
    def tuned_on(cls, excerpts: pa.Array, length: int) -> "Anchoring":
        """Build the table from n-grams that occur in at least ``MIN_COMMON_EXCERPTS`` excerpts."""
        excerpt_hashes = [np.zeros(0, np.uint64)]
        for excerpt in excerpts.cast(pa.large_binary()).to_pylist():
            hashes = np.sort(
                _hash_ngrams(
                    np.frombuffer(excerpt, np.uint8), _choose_ngram_size(length)
                )
            )
            excerpt_hashes.append(hashes[run_start_mask(hashes)])
        all_hashes = np.sort(np.concatenate(excerpt_hashes))
        shifted = all_hashes[MIN_COMMON_EXCERPTS - 1 :]
        is_common = np.zeros(2**_TABLE_BITS, bool)
        is_common[_hash_table_slots(shifted[shifted == all_hashes[: len(shifted)]])] = (
            True
        )
        return cls(length, is_common)

    def _picks(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per chunk, the window offsets where a new anchor is selected, and its hash."""
        ngram_size = _choose_ngram_size(self.length)
        mask = 2**_POSITION_BITS - 1
        for chunk_start in range(0, len(data) - self.length + 1, _CHUNK_SIZE):
            read_start = max(chunk_start - 1, 0)
            hashes = _hash_ngrams(
                data[read_start : chunk_start + _CHUNK_SIZE + self.length - 1],
                ngram_size,
            )
            ranks = (hashes >> 2).view(np.int64) & ~mask | np.arange(len(hashes))
            ranks[np.flatnonzero(self.common[_hash_table_slots(hashes)])] |= 2**62
            min_ranks = _sliding_minima(ranks, self.length - ngram_size + 1)
            change_points = np.flatnonzero(run_start_mask(min_ranks))[
                chunk_start - read_start :
            ]
            yield read_start + change_points, hashes[min_ranks[change_points] & mask]

    def segments(self, data: np.ndarray, offsets: np.ndarray) -> Segments:
        """Split the texts into segments that cover each window within a text exactly once."""
        anchor_chunks = list(self._picks(np.pad(data, (0, self.length))))
        change_points, anchor_hashes = (
            np.concatenate(part) for part in zip(*anchor_chunks)
        )
        window_ends = np.maximum(offsets[:-1], offsets[1:] - self.length + 1)
        splits = np.sort(np.concatenate([change_points, offsets, window_ends]))
        splits = splits[run_start_mask(splits)]
        text_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
        valid_idx = np.flatnonzero(splits[:-1] < window_ends[text_idx])
        text_idx = text_idx[valid_idx]
        anchor = anchor_hashes[
            np.searchsorted(change_points, splits[valid_idx], "right") - 1
        ]
        start = splits[valid_idx] - offsets[text_idx]
        end = splits[valid_idx + 1] - offsets[text_idx]

        # Periodic text selects the same n-gram repeatedly. Merge these runs, up to a size limit.
        is_first = (
            run_start_mask(anchor)
            | run_start_mask(text_idx)
            | run_start_mask(start // MAX_SEGMENT_WINDOWS)
        )
        first = np.flatnonzero(is_first)
        last = np.flatnonzero(np.roll(is_first, -1))
        anchor, is_common = (
            anchor[first].view(np.int64),
            self.common[_hash_table_slots(anchor[first])],
        )
        return Segments(
            text_idx[first], start[first], end[last], anchor, is_common, last > first
        )
