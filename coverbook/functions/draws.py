"""Deterministic random values derived from a seed, a name and the row key.

Unlike ``rand``, the values are stable across repartitioning and task retries.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_RANDOM_BITS = 52
# A Poisson(1) sample exceeds this with probability below 1e-9.
_MAX_POISSON_COUNT = 11


@dataclass(frozen=True)
class KeyedRandom:
    """Random generator for rows identified by ``key``. Each name gives an independent stream."""

    seed: int
    key: tuple[Column | str, ...]

    def uniform(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly from the open interval ``(low, high)``."""
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{self.seed}:{name}"), *self.key), 64 - _RANDOM_BITS
        )
        return (bits + 0.5) * ((high - low) / 2**_RANDOM_BITS) + low

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer from ``low`` to ``high``, inclusive."""
        return F.floor(self.uniform(name) * (high - low + 1)) + low

    def choice(self, name: str, weights: Mapping[str | int, float]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        *bounds, total_weight = accumulate(weights.values())
        *values, last_value = weights
        sample = self.uniform(name, 0.0, total_weight)
        branches = (
            F.when(sample < bound, value) for bound, value in zip(bounds, values)
        )
        return F.coalesce(*branches, F.lit(last_value))

    def resample_count(self, name: str) -> Column:
        """Sample a Poisson(1) bootstrap weight, for resampling a large table with replacement."""
        counts = range(_MAX_POISSON_COUNT + 1)
        return self.choice(name, {count: 1 / math.factorial(count) for count in counts})
