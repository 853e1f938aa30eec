"""ProbMinHash signatures and exact probability Jaccard similarity for weighted word shingles.

The similarity is defined in Moulton and Jiang, "Maximally consistent sampling and the Jaccard index
of probability distributions" (2018). It equals the standard Jaccard index when no shingle repeats.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from coverbook.llm.arrays import sizes_to_offsets, splitmix64_mix

_STRIDE = 0x9E3779B97F4A7C15
_ROUNDING_TOLERANCE = 1e-9


class Shingles(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with weights that sum to 1."""

    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, text: str, size: int) -> "Shingles":
        """Build shingles of ``size`` lowercase words, weighted by 1 + ln(count).

        A text with fewer words is padded to form a single shingle.
        """
        words = text.lower().encode().split()
        words += [b""] * (size - len(words))
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingle_hashes = word_hashes
        for offset in range(1, size):
            shingle_hashes = shingle_hashes[:-1] * _STRIDE + word_hashes[offset:]
        keys, counts = np.unique(shingle_hashes, return_counts=True)
        weights = 1 + np.log(counts)
        return cls(keys, weights / weights.sum())


def _flatten_shingles(
    texts: Sequence[Shingles],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text_idx = np.repeat(np.arange(len(texts)), [len(text.keys) for text in texts])
    return text_idx, *(np.concatenate(arrays) for arrays in zip(*texts))


def compute_minhash_signatures(texts: Sequence[Shingles], num_slots: int) -> np.ndarray:
    """Compute a MinHash signature for each text, as one row of shingle hashes.

    Two signatures match in a slot with probability equal to the texts' probability Jaccard.

    Implements ProbMinHash1a from Ertl, "ProbMinHash" (2020). Each shingle generates arrivals from a
    Poisson process seeded by its hash, with its weight as the rate. Each arrival maps to a random
    slot, which keeps the earliest one. A shingle is dropped once it can no longer update any slot.
    """
    text_idx, keys, rates = _flatten_shingles(texts)
    min_times = np.full(len(texts) * num_slots, np.inf)
    signatures = np.zeros(len(texts) * num_slots, np.uint64)
    last_arrivals, num_draws = np.zeros(len(keys)), 0
    while len(keys):
        draws = np.arange(num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64)[
            :, None
        ]
        random_bits = splitmix64_mix(keys + draws * _STRIDE)
        wait_times = -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40)
        arrivals = last_arrivals + np.cumsum(wait_times, axis=0) / rates
        slot_idx = text_idx * num_slots + (
            (random_bits & (2**24 - 1)) * num_slots >> 24
        ).view(np.int64)
        np.minimum.at(min_times, slot_idx.ravel(), arrivals.ravel())
        draw_idx, shingle_idx = np.nonzero(arrivals == min_times[slot_idx])
        signatures[slot_idx[draw_idx, shingle_idx]] = keys[shingle_idx]

        active = np.flatnonzero(
            arrivals[-1] < min_times.reshape(-1, num_slots).max(axis=1)[text_idx]
        )
        text_idx = text_idx[active]
        keys = keys[active]
        rates = rates[active]
        last_arrivals = arrivals[-1][active]
        num_draws += len(draws)
    return signatures.reshape(-1, num_slots)


def compute_band_keys(
    texts: Sequence[Shingles], num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one hash for each LSH band of each text's MinHash signature."""
    bands = compute_minhash_signatures(texts, num_bands * rows_per_band).reshape(
        len(texts), num_bands, rows_per_band
    )
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = splitmix64_mix(keys + bands[:, :, row])
    return keys.view(np.int64)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Return the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over all shared shingles i."""
    _, left_idx, right_idx = np.intersect1d(
        left.keys, right.keys, True, return_indices=True
    )
    x = left.weights[left_idx]
    y = right.weights[right_idx]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    # After sorting by x / y, the maximum comes from y for shingles up to i and from x for the rest.
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def cluster_similar_texts(
    texts: Sequence[Shingles], labels: Sequence[int], threshold: float
) -> np.ndarray:
    """Return the minimum label in each text's connected component.

    Texts are connected if they share a label or their similarity is at least ``threshold``. If
    shared shingles make up fractions X and Y of two texts' weights, their similarity is at most
    1 / (1 / X + 1 / Y - 1). Only pairs that pass this bound and are not yet connected are compared.
    """
    labels = np.array(labels, np.int64)
    threshold = threshold - _ROUNDING_TOLERANCE
    text_idx, keys, weights = _flatten_shingles(texts)
    _, shingle_ids, doc_frequencies = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies[shingle_ids] > 1
    is_candidate = np.bincount(text_idx, weights * is_shared) >= threshold
    entries = np.flatnonzero(is_shared & is_candidate[text_idx])
    shingle_ids = shingle_ids[entries]
    weights = weights[entries]
    candidate_rows = np.flatnonzero(is_candidate)
    offsets = sizes_to_offsets(
        np.bincount(text_idx[entries], minlength=len(texts))[candidate_rows]
    )

    row_weights = np.zeros(len(doc_frequencies))
    for i, row in enumerate(candidate_rows):
        later_rows, (start, end) = candidate_rows[i + 1 :], offsets[i : i + 2]
        if (labels[later_rows] == labels[row]).all():
            continue
        row_weights[shingle_ids[start:end]] = weights[start:end]
        shared_weights = row_weights[shingle_ids[end:]]
        row_starts = offsets[i + 1 : -1] - end
        row_weights[shingle_ids[start:end]] = 0
        x = np.add.reduceat(shared_weights, row_starts)
        y = np.add.reduceat(weights[end:] * (shared_weights > 0), row_starts)
        for other_row in later_rows[
            (x * y > threshold * (x + y - x * y)) & (labels[later_rows] != labels[row])
        ]:
            min_label, max_label = sorted(labels[[row, other_row]])
            if (
                min_label < max_label
                and probability_jaccard(texts[row], texts[other_row]) >= threshold
            ):
                labels[labels == max_label] = min_label
    return labels


def select_rarest_prefixes(
    texts: Sequence[Shingles], reference_texts: Sequence[Shingles], threshold: float
) -> list:
    """Return each text's shortest shingle prefix with total weight above 1 - ``threshold``.

    Shingles are ordered by ascending document frequency in ``reference_texts``. All weight before
    two texts' first shared shingle is unshared, so similar texts have that shingle in both prefixes.
    """
    reference_keys = np.sort(
        np.concatenate(
            [np.zeros(0, np.uint64), *(text.keys for text in reference_texts)]
        )
    )
    prefixes = []
    for keys, weights in texts:
        doc_frequencies = np.searchsorted(
            reference_keys, keys, "right"
        ) - np.searchsorted(reference_keys, keys)
        order = np.argsort(doc_frequencies, kind="stable")
        prefix_length = (
            np.searchsorted(
                np.cumsum(weights[order]), 1 - threshold + 2 * _ROUNDING_TOLERANCE
            )
            + 1
        )
        prefixes.append(keys[order[:prefix_length]].view(np.int64))
    return prefixes
