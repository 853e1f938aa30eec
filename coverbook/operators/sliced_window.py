"""Exact window functions over groups too large for one task.

Spark assigns each window partition to a single task, so a ranking of all customers, or a running
balance of a policy that holds a third of the instalments, does not scale. Here each large group is
range-partitioned into slices at sampled sort keys. The window runs within each slice, and a table
with one summary per slice supplies the contribution of the other slices. That table has a row per
slice boundary, and the sample size caps the boundaries, so it is always small enough to broadcast.
Small groups are not split and only incur the cost of the ordinary window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import as_column
from coverbook.functions.predicates import known
from coverbook.operators import measures
from coverbook.operators.measures import WindowMeasure
from coverbook.operators.skew import (
    DRAW,
    SAMPLES_PER_SHARE,
    distinct_within,
    sample_rows,
    estimate_shuffle_width,
)
from coverbook.operators.width import Width

_KEY = "_sort_key"
_SLICE = "_slice"
_CUT_TIE = "_cut_tie"


def ascending(number: Column | str) -> list[Column]:
    """Return sort keys for ascending order with nulls last."""
    number = as_column(number)
    return [number.isNull(), number]


def descending_sort_keys(number: Column | str) -> list[Column]:
    """Return sort keys for descending numeric order with nulls last."""
    number = as_column(number)
    # Unlike negation, this cannot overflow at the smallest integer.
    return [number.isNull(), -1 - number]


def _struct_of(columns: Sequence[Column | str]) -> Column:
    return F.struct(
        *(as_column(column).alias(f"k{i}") for i, column in enumerate(columns))
    )


def _hash_of(columns: Sequence[Column | str]) -> Column:
    return F.xxhash64(*columns) if columns else F.lit(0)


def _sample_slice_boundaries(
    rows: DataFrame, key: Column, peers: Column
) -> tuple[list[Row], Width]:
    """Return ordered, JSON-encoded sort keys that split each group into slices of about one share.

    Also returns the shuffle width for the slices, estimated from the same sample.
    """
    sorted_keys = F.sort_array(
        F.collect_list(F.struct(key.alias("key"), peers.alias("peers")))
    )
    boundary_keys = F.filter(
        sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_SHARE == 0
    )

    def encode_boundary(boundary: Column) -> Column:
        as_json = F.to_json(
            boundary["key"], {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
        )
        return F.struct("group", as_json.alias("key"), boundary["peers"].alias("peers"))

    all_boundaries = F.flatten(F.collect_list(F.transform("cuts", encode_boundary)))
    ((boundaries, sample_size, highest_draw),) = (
        sample_rows(rows)
        .groupBy(key["k0"].alias("group"))
        .agg(
            boundary_keys.alias("cuts"),
            F.count("*").alias("sampled"),
            F.max(DRAW).alias(DRAW),
        )
        .agg(all_boundaries, F.sum("sampled"), F.max(DRAW))
        .collect()
    )
    width = estimate_shuffle_width(rows.sparkSession, sample_size, highest_draw)
    return sorted(boundaries, key=lambda boundary: boundary.group), width


def _with_slice_id(rows: DataFrame, key: Column, boundaries: list[str]) -> DataFrame:
    """Add a slice id counting boundaries <= the key, by binary search (one bit per projection)."""
    key_type = rows.select(key).schema[0].dataType.simpleString()
    rows = rows.withColumns({_KEY: key.cast(key_type), _SLICE: F.lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        level = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        pivot = F.get(F.from_json(F.lit(f"[{level}]"), f"array<{key_type}>"), _SLICE)
        next_bit = F.when(pivot <= F.col(_KEY), 1).otherwise(0)
        rows = rows.withColumn(_SLICE, F.col(_SLICE) * 2 + next_bit)
    return rows.drop(_KEY)


@dataclass(frozen=True)
class SlicedWindow:
    """Rows that are grouped, ordered and split into slices. Build one with :meth:`over`."""

    rows: DataFrame
    partition_by: Sequence[str]
    order_by: Sequence[Column | str]
    cuts: Sequence[Row]
    width: Width
    cut_rows: DataFrame | None = None
    """The rows of the split groups, when a cheaper plan than filtering ``rows`` is available."""

    @classmethod
    def over(
        cls,
        rows: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[Column | str],
        distinct: bool = False,
    ) -> "SlicedWindow":
        """Slice ``rows``, which are read several times and should be a scan or a checkpoint.

        ``order_by`` is ascending with nulls first; see :func:`ascending` and
        :func:`descending_sort_keys`. Its last key must break all ties on the other keys. With
        ``distinct``, duplicate rows are dropped.
        """
        key = _struct_of([_hash_of(partition_by), *order_by])
        boundaries, width = _sample_slice_boundaries(
            rows, key, _hash_of([*partition_by, *order_by[:-1]])
        )
        window = cls(rows, partition_by, order_by, boundaries, width)
        keys = list(dict.fromkeys(boundary.key for boundary in boundaries))
        sliced = _with_slice_id(rows, F.when(window._in_cut_group(), key), keys)
        if not distinct:
            cut_rows = sliced.filter(window._in_cut_group())
            return replace(
                window, rows=width.spread(sliced, *window.clustering), cut_rows=cut_rows
            )
        deduplicate = partial(
            distinct_within,
            sliced,
            window.clustering,
            len(keys) < len(boundaries),
            width,
        )
        return replace(
            window,
            rows=deduplicate(),
            cut_rows=deduplicate(only=window._in_cut_group()),
        )

    @property
    def clustering(self) -> list[str]:
        """The columns that identify a slice. Grouping results by them needs no extra shuffle."""
        return [*self.partition_by, _SLICE]

    def on(self, rows: DataFrame) -> "SlicedWindow":
        """Reuse these slices for rows derived from :meth:`measure`, without another shuffle."""
        return replace(self, rows=rows, cut_rows=None)

    def measure(self, **named_measures: WindowMeasure) -> DataFrame:
        """Add one column per measure. The result also keeps an internal column for :meth:`on`."""
        return self._measured(named_measures)

    def rank(self, **additive_measures: WindowMeasure) -> DataFrame:
        """Add ``position``, ``rank`` and ``group_size``, plus any additional sums or counts.

        Rows that differ only in the last sort key share a rank. Such a tie can span any number of
        slices, so the rank is the row's position minus its offset within the tie.
        """
        *rank_keys, tiebreaker = self.order_by
        peer_keys = [*self.partition_by, *rank_keys]
        is_split_tie = _hash_of(peer_keys).isin(
            sorted({boundary.peers for boundary in self.cuts})
        )
        rows = self.rows.withColumn(
            _CUT_TIE, F.when(is_split_tie, _struct_of(rank_keys))
        )

        in_slice = Window.partitionBy(*self.partition_by, _SLICE, *rank_keys).orderBy(
            tiebreaker
        )
        slices = Window.partitionBy(*self.partition_by, _CUT_TIE).orderBy(_SLICE)
        position = measures.position()
        position_in_tie = replace(
            position,
            inside=lambda _: position.inside(in_slice),
            outside=lambda counts, _: F.when(
                known(_CUT_TIE), position.outside(counts, slices)
            ),
        )
        rank_measures = {
            "position": position,
            "rank": position_in_tie,
            "group_size": measures.group_size(),
        }
        ranked = self.on(rows)._measured(rank_measures | additive_measures, _CUT_TIE)
        return ranked.withColumn("rank", F.col("position") - F.col("rank") + 1).drop(
            _CUT_TIE
        )

    def _in_cut_group(self) -> Column:
        return _hash_of(self.partition_by).isin(
            sorted({boundary.group for boundary in self.cuts})
        )

    def _measured(
        self, named_measures: dict[str, WindowMeasure], *extra_keys: str
    ) -> DataFrame:
        """Add the measure columns, grouping each slice's summary by ``extra_keys``."""
        in_slice = Window.partitionBy(*self.partition_by, _SLICE).orderBy(
            *self.order_by
        )
        windowed = self.rows.withColumns(
            {name: m.inside(in_slice) for name, m in named_measures.items()}
        )
        if not self.cuts:
            local_results = {
                name: m.merge(F.col(name), F.lit(None))
                for name, m in named_measures.items()
            }
            return windowed.withColumns(local_results)

        # A struct join key is null-safe, so summaries also match when a group column is null.
        summary_keys = [*self.partition_by, _SLICE, *extra_keys]
        join_key = _struct_of(summary_keys)
        slices = Window.partitionBy(*self.partition_by).orderBy(_SLICE)
        outside = [
            m.outside(F.col(name), slices).alias(name)
            for name, m in named_measures.items()
        ]
        summaries = (
            (self.cut_rows or self.rows.filter(self._in_cut_group()))
            .groupBy(*summary_keys)
            .agg(
                *(
                    m.summary(_struct_of(self.order_by)).alias(name)
                    for name, m in named_measures.items()
                )
            )
            .select(join_key.alias("_address"), F.struct(*outside).alias("_outside"))
        )
        merged = {
            name: m.merge(F.col(name), F.col("_outside")[name])
            for name, m in named_measures.items()
        }
        return (
            windowed.join(F.broadcast(summaries), join_key == F.col("_address"), "left")
            .withColumns(merged)
            .drop("_address", "_outside")
        )
