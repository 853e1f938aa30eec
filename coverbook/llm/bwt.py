"""Compute per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

Each shard's suffixes are sorted once, independently. The merge uses only the BWTs. It refines the
interleave of their rows as in Holt and McMillan, "Merging of multi-string BWTs with applications"
(2014), and skips resolved blocks as in Egidi and Manzini, "Lightweight BWT and LCP merging via the
Gap algorithm" (2017). Each pass here doubles the depth, whereas theirs add one symbol.

A shard is treated as a cyclic sequence of symbols below 512, with a separator between its strings.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from coverbook.llm.arrays import sizes_to_offsets, run_start_mask

_INDEX_BITS = 15
_SYMBOL_BITS = 9
_INITIAL_DEPTH = 5

MAX_SHARD_SYMBOLS = 2**_INDEX_BITS


def _find_equal_key_runs(
    sorted_keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position of each key's run of equal keys, and the indices of tied keys."""
    is_run_start = run_start_mask(sorted_keys)
    is_tied = ~is_run_start
    is_tied[:-1] |= ~is_run_start[1:]
    return np.maximum.accumulate(positions * is_run_start), np.flatnonzero(is_tied)


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute a shard's BWT and suffix array by prefix tripling."""
    size, depth = len(symbols), _INITIAL_DEPTH
    wrapped_symbols = np.resize(symbols, size + depth).astype(np.int64)
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys = keys << _SYMBOL_BITS | wrapped_symbols[offset : offset + size]
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    positions = starts = np.arange(size)
    while True:
        sorted_keys = np.sort(keys << _INDEX_BITS | starts)
        suffix_array[positions] = starts = sorted_keys & (MAX_SHARD_SYMBOLS - 1)
        rank[starts], tied_idx = _find_equal_key_runs(
            sorted_keys >> _INDEX_BITS, positions
        )
        if not len(tied_idx) or depth >= size:
            return symbols[suffix_array - 1], suffix_array
        positions = positions[tied_idx]
        starts = starts[tied_idx]
        keys = rank[starts]
        for offset in (depth, 2 * depth):
            keys = keys << _INDEX_BITS | rank.take(starts + offset, mode="wrap")
        depth *= 3


@dataclass(frozen=True)
class MergedBWT:
    """The merged sort order of several BWTs' rows, numbered consecutively across shards."""

    interleave: np.ndarray
    passes: list[tuple[np.ndarray, np.ndarray]]
    """For pass p, each row's block at depth 2**p and its successor row 2**p symbols ahead."""

    def common_prefixes(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        """Return each row pair's longest common prefix length, exact up to the merge depth."""
        lengths = np.zeros(len(rows), np.int64)
        rows, other_rows = rows.copy(), other_rows.copy()
        for power, (block_ids, successors) in reversed(list(enumerate(self.passes))):
            matches = np.flatnonzero(block_ids[rows] == block_ids[other_rows])
            lengths[matches] += 2**power
            rows[matches], other_rows[matches] = (
                successors[rows[matches]],
                successors[other_rows[matches]],
            )
        return lengths


def merge(transforms: Sequence[np.ndarray], depth: int) -> MergedBWT:
    """Interleave the BWTs' rows so that they are sorted on at least the first ``depth`` symbols.

    A block is a run of the interleave whose rows share a prefix at the current depth. Each pass
    splits it by the blocks of the successor rows. Each shard's rows are already in that order, so
    the stable sort below only merges one sorted run per shard.
    """
    offsets = sizes_to_offsets([len(bwt) for bwt in transforms])
    successors = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, offsets)
        ]
    )
    size = len(successors)
    keys = np.concatenate(transforms)[successors]
    interleave = np.empty(size, np.int64)
    block_ids = np.empty(size, np.int64)
    positions = rows = np.arange(size)
    passes = []
    while True:
        order = np.argsort(keys, kind="stable")
        interleave[positions] = rows = rows[order]
        block_ids[rows], tied_idx = _find_equal_key_runs(keys[order], positions)
        passes.append((block_ids.astype(np.int32), successors))
        if not len(tied_idx) or 2 ** (len(passes) - 1) >= depth:
            return MergedBWT(interleave, passes)
        is_unresolved = np.zeros(size, bool)
        is_unresolved[rows[tied_idx]] = True
        positions = positions[tied_idx]
        rows = np.flatnonzero(is_unresolved)
        keys = block_ids[rows] * size + block_ids[successors[rows]]
        successors = successors[successors]
