"""Joins, aggregations and deduplication that stay balanced under key skew.

A bounded sample identifies the hot keys and estimates how many tasks the table needs. The sample
only affects partitioning: every row is processed, and results do not depend on it.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverbook.operators.width import ROWS_PER_TASK, Width, get_shuffle_partitions
from coverbook.sources.scratch import checkpoint

# A table is modelled as equal-sized shares, with enough per shuffle partition for hashing to
# distribute them evenly. A key is hot when it has at least one share's worth of rows.
SHARES_PER_PARTITION = 16
MAX_SHARES = 2**14
MIN_ROWS_PER_SHARE = 250
MAX_ROWS_PER_SHARE = ROWS_PER_TASK // SHARES_PER_PARTITION
SAMPLES_PER_SHARE = 8

# Size is measured as serialised JSON, which tends to overestimate it.
MAX_BROADCAST_BYTES = 48 * 2**20

# A task can read this multiple of the average row count before its later rows are undersampled.
_TASK_SKEW_FACTOR = 4
_MIN_SAMPLE_BUDGET = 2**17

COPIES, DRAW = "_copies", "_draw"
_SALT = "_salt"
_ORIGIN = "_origin"
_SERIAL = "_serial"


def sample_rows(rows: DataFrame) -> DataFrame:
    """Return a uniform sample of about ``SAMPLES_PER_SHARE`` rows per share of the table.

    Keeps the rows with the lowest random draws (bottom-k sampling), so no upfront count is needed.
    The more rows a task has read, the larger the table must be, so the acceptance threshold drops.
    A table too large for the session's partitions gets more shares, up to ``MAX_SHARES``. Each row
    keeps its ``DRAW`` for :func:`estimate_shuffle_width`.
    """
    partitions = get_shuffle_partitions(rows.sparkSession)
    sample_size = SAMPLES_PER_SHARE * min(partitions * SHARES_PER_PARTITION, MAX_SHARES)
    tasks = max(rows._jdf.queryExecution().toRdd().getNumPartitions(), 1)
    task_budget = min(
        sample_size, max(_TASK_SKEW_FACTOR * sample_size, _MIN_SAMPLE_BUDGET) / tasks
    )
    rows_read = F.monotonically_increasing_id() % 2**33 + 1
    threshold = F.least(
        task_budget / rows_read, F.lit(SAMPLES_PER_SHARE / MIN_ROWS_PER_SHARE)
    )
    within_min_rate = F.col(DRAW) < SAMPLES_PER_SHARE / MAX_ROWS_PER_SHARE
    candidates = rows.withColumn(DRAW, F.rand(seed=0)).filter(
        (F.col(DRAW) < threshold) | within_min_rate
    )
    in_sample = (rows_read <= sample_size) | within_min_rate
    task_samples = candidates.sortWithinPartitions(DRAW).filter(in_sample)
    sample = task_samples.orderBy(DRAW).limit(SAMPLES_PER_SHARE * MAX_SHARES)
    # Spark optimises away the limit on a table known to be smaller, leaving multiple partitions.
    return sample.coalesce(1).sortWithinPartitions(DRAW).filter(in_sample)


def estimate_shuffle_width(
    spark: SparkSession, sampled: int | None, highest_draw: float | None
) -> Width:
    """Estimate a table's shuffle width. ``highest_draw`` approximates the sampling fraction."""
    return Width.for_rows(spark, sampled / highest_draw if highest_draw else 0)


@dataclass(frozen=True)
class KeySample:
    """Sampled hash frequencies for a table's key columns, plus the table's shuffle width.

    Steps that process the same rows, or most of them, can reuse one sample instead of each
    scanning the table.
    """

    hashes: dict[str, Counter[int]]
    width: Width

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> "KeySample":
        """Sample the columns ``keys`` in one scan."""
        names = list(dict.fromkeys(keys))
        sample = (
            sample_rows(rows.select(names))
            .select(*map(F.xxhash64, names), DRAW)
            .collect()
        )
        hashes = {
            name: Counter(row[index] for row in sample)
            for index, name in enumerate(names)
        }
        highest_draw = max((row[DRAW] for row in sample), default=None)
        return cls(
            hashes, estimate_shuffle_width(rows.sparkSession, len(sample), highest_draw)
        )


def _count_copies_per_partition(rows: DataFrame, width: Width) -> DataFrame:
    """Deduplicate rows within each input partition, storing the occurrence count in ``COPIES``."""
    tagged = rows.withColumn(_ORIGIN, F.spark_partition_id())
    grouped = width.spread(tagged, *tagged.columns).groupBy(tagged.columns)
    return grouped.agg(F.count("*").alias(COPIES)).drop(_ORIGIN)


def distinct_within(
    rows: DataFrame,
    clustering: Sequence[str],
    hot_copies: bool,
    width: Width,
    only: Column | None = None,
) -> DataFrame:
    """Deduplicate rows using the shuffle by ``clustering`` that the next step already needs.

    That shuffle has no map-side combine, so when a row is heavily duplicated (``hot_copies``), a
    separate shuffle that has one is used. The ``only`` filter is applied after the shuffle, so
    calls that differ only in that filter share one scan and one shuffle.
    """
    if width.tasks:
        combined = (
            _count_copies_per_partition(rows, width).drop(COPIES)
            if hot_copies
            else rows
        )
        shuffled = width.spread(combined, *clustering)
    else:
        shuffled = rows.distinct() if hot_copies else rows.repartition(*clustering)
    if only is not None:
        # Referencing the partition id prevents predicate pushdown.
        shuffled = shuffled.filter(F.when(only, F.spark_partition_id()) >= 0)
    return shuffled if hot_copies and not width.tasks else shuffled.distinct()


@dataclass(frozen=True)
class _HotKeys:
    """The hashes of a key's hot values, grouped by their number of salt buckets.

    The bucket count scales with the value's row count, so all hot values together get at most a few
    salts per share.
    """

    key: str
    by_ways: dict[int, list[int]]
    hot_copies: bool
    width: Width

    @classmethod
    def find(
        cls, rows: DataFrame | KeySample, key: str, row_id: str | None
    ) -> "_HotKeys":
        sample = (
            rows
            if isinstance(rows, KeySample)
            else KeySample.of(rows, key, row_id or key)
        )
        hashes_by_salt_count: dict[int, list[int]] = {}
        for key_hash, frequency in sample.hashes[key].most_common():
            if shares := frequency // SAMPLES_PER_SHARE:
                hashes_by_salt_count.setdefault(2 ** shares.bit_length(), []).append(
                    key_hash
                )
        max_copies = max(sample.hashes[row_id or key].values(), default=0)
        return cls(
            key, hashes_by_salt_count, max_copies >= SAMPLES_PER_SHARE, sample.width
        )

    @property
    def clustering(self) -> list[str]:
        return [self.key, _SALT] if self.by_ways else [self.key]

    def _ways_for(self, key: Column | str) -> Column:
        salt_counts = (
            F.when(F.xxhash64(key).isin(hashes), n)
            for n, hashes in self.by_ways.items()
        )
        return F.coalesce(*salt_counts, F.lit(1))

    def _salted(self, rows: DataFrame, row_id: str | None) -> DataFrame:
        """Assign a salt to each row of a hot key.

        Salts never depend on row order, so task retries are deterministic. When duplicates are
        retained, only their source partition distinguishes them.
        """
        if self.by_ways:
            hash_columns = (
                [row_id] if row_id else [*rows.columns, F.spark_partition_id()]
            )
            salt = F.pmod(F.xxhash64(*hash_columns), self._ways_for(self.key))
            rows = rows.withColumn(_SALT, salt.cast("int"))
        return rows

    def scatter(self, rows: DataFrame, row_id: str | None) -> DataFrame:
        """Salt the rows, and deduplicate them if ``row_id`` is given."""
        rows = self._salted(rows, row_id)
        if not row_id:
            return rows
        return distinct_within(rows, self.clustering, self.hot_copies, self.width)

    def scatter_counted(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Salt and deduplicate the rows, storing the occurrence count in ``COPIES``.

        Duplicates are counted in the sort order that the join already needs. An aggregation would
        hold the rows a second time, in a hash table alongside that sort.
        """
        salted = self._salted(rows, row_id)
        copies = F.count("*")
        if self.hot_copies:
            salted = _count_copies_per_partition(salted, self.width)
            copies = F.sum(COPIES)
        if self.width.tasks:
            shuffled = self.width.spread(salted, *self.clustering)
        else:
            shuffled = salted.repartition(*self.clustering)
        columns = dict.fromkeys([*self.clustering, *rows.columns])
        dedup_window = Window.partitionBy(*columns).orderBy(row_id)
        full_frame = dedup_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        counts = {
            COPIES: copies.over(full_frame),
            _SERIAL: F.row_number().over(dedup_window),
        }
        return shuffled.withColumns(counts).filter(F.col(_SERIAL) == 1).drop(_SERIAL)

    def _counted(self, salted: DataFrame) -> DataFrame:
        """Deduplicate the rows, storing the occurrence count in ``COPIES``."""
        counted = salted.withColumn(COPIES, F.lit(1))
        if self.width.tasks:
            combined = (
                _count_copies_per_partition(salted, self.width)
                if self.hot_copies
                else counted
            )
            counted = self.width.spread(combined, *self.clustering)
        elif not self.hot_copies:
            counted = counted.repartition(*self.clustering)
        return counted.groupBy(salted.columns).agg(F.sum(COPIES).alias(COPIES))

    def subtotals(
        self,
        rows: DataFrame,
        row_id: str | None,
        by: Sequence[str],
        aggs: Sequence[Column],
    ) -> DataFrame:
        """Aggregate by the key, its salt and the columns ``by``."""
        rows = self._salted(rows, row_id)
        shuffled = (
            self._counted(rows) if row_id else self.width.spread(rows, *self.clustering)
        )
        return shuffled.groupBy(*self.clustering, *by).agg(*aggs).drop(_SALT)

    def replicate(self, table: DataFrame, key: Column) -> DataFrame:
        """Replicate the rows of each hot key once per salt."""
        if not self.by_ways:
            return table
        return table.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), self._ways_for(key) - 1))
        )

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str,
        row_id: str | None,
        counted: bool = False,
    ) -> DataFrame:
        """Join on the key and salt, keeping the salt column in the result."""
        # Cast the join key, because equal values of different numeric types hash differently.
        table_key = F.col(self.key).try_cast(rows.schema[self.key].dataType)
        # Unless it broadcasts the table, Spark shuffles the rows to the same partition count.
        replicated = self.width.spread(
            self.replicate(table, table_key), *self.clustering
        )
        salt_rows = self.scatter_counted if counted else self.scatter
        return salt_rows(rows, row_id).join(replicated, self.clustering, how)

    def add_up(self, partials: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge the partial aggregates of each hot key, preserving their data types."""
        if not self.by_ways:
            return partials
        agg_fields = partials.schema.fields[len(keys) :]
        sums = (
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in agg_fields
        )
        return self.width.spread(partials, self.key).groupBy(*keys).agg(*sums)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    once_per: str | None = None,
    counted: bool = False,
    like: KeySample | None = None,
) -> DataFrame:
    """Join many ``rows`` to a lookup ``table`` that has few rows per key, salting the hot keys.

    Spark's skew join optimisation does not apply when one side was just aggregated by the join
    key, as most tables here are. ``rows`` is read again to detect hot keys, so it should be a scan
    or a checkpoint, unless ``like`` supplies a representative sample. With ``once_per``, rows are
    deduplicated by that id, and ``counted`` keeps their occurrence count in ``COPIES``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is 'inner' or 'left', not {how!r}.")
    if counted and not once_per:
        raise ValueError("Copies can only be counted by an id, given as once_per.")
    hot_keys = _HotKeys.find(like or rows, key, once_per)
    return hot_keys.join(rows, table, how, once_per, counted).drop(_SALT)


def salted_join_totals(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *aggs: Column,
    only: Column,
    once_per: str,
) -> DataFrame:
    """Compute counts and sums by ``key`` over an inner :func:`salted_join` filtered by ``only``.

    Partial aggregation runs in the join's tasks, so only about one row per key is reshuffled.
    """
    hot_keys = _HotKeys.find(rows, key, once_per)
    matched = hot_keys.join(rows, table, "inner", once_per).filter(only)
    return hot_keys.add_up(
        matched.groupBy(hot_keys.clustering).agg(*aggs).drop(_SALT), [key]
    )


def find_orphans(
    rows: DataFrame, parents: DataFrame, key: str, like: KeySample | None = None
) -> DataFrame:
    """Return the rows with no match in ``parents``, including null keys (a salted anti join)."""
    parent_keys = parents.select(key, F.lit(True).alias("_found"))
    joined = salted_join(rows, parent_keys, key, "left", like=like)
    return joined.filter(F.col("_found").isNull()).drop("_found")


@dataclass(frozen=True)
class SmallTable:
    """A table derived from large ones that is probably small enough to broadcast.

    Spark would only learn its size after shuffling the other side of a join, so the table is
    materialised and measured first, then broadcast if it fits.
    """

    rows: DataFrame
    fits: bool

    @classmethod
    def of(cls, table: DataFrame) -> "SmallTable":
        """Checkpoint the table and check its size against the broadcast limit."""
        table = checkpoint(table)
        (size_bytes,) = table.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()
        return cls(table, (size_bytes or 0) <= MAX_BROADCAST_BYTES)

    def join_to(self, rows: DataFrame, key: str) -> DataFrame:
        """Inner join ``rows`` to this table, by broadcast if it fits, else :func:`salted_join`."""
        return (
            rows.join(F.broadcast(self.rows), key)
            if self.fits
            else salted_join(rows, self.rows, key)
        )


def join_small_table(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` to ``table``, broadcasting it if it fits; see :class:`SmallTable`."""
    return SmallTable.of(table).join_to(rows, key)


def deduplicate_by_id(rows: DataFrame, row_id: str) -> DataFrame:
    """Deduplicate rows, partitioning by id. ``rows`` is read twice, as in :func:`salted_join`."""
    hot_keys = _HotKeys.find(rows, row_id, row_id)
    return distinct_within(rows, [row_id], hot_keys.hot_copies, hot_keys.width)


def deduplicate_by_parent(rows: DataFrame, row_id: str, parent_key: str) -> DataFrame:
    """Deduplicate rows, co-locating those with the same parent key unless that key is hot.

    A plain ``distinct`` spreads a parent's rows across partitions, so grouping by parent afterwards
    reshuffles the whole table. After this function, it shuffles about one row per parent.
    """
    return _HotKeys.find(rows, parent_key, row_id).scatter(rows, row_id).drop(_SALT)


def partial_aggregate_by(
    rows: DataFrame, keys: Sequence[str], *aggs: Column, once_per: str | None = None
) -> DataFrame:
    """Like :func:`aggregate_by`, but leave hot keys' partial aggregates for the caller to merge."""
    return _HotKeys.find(rows, keys[0], once_per).subtotals(
        rows, once_per, keys[1:], aggs
    )


def aggregate_by(
    rows: DataFrame,
    keys: Sequence[str],
    *aggs: Column,
    once_per: str | None = None,
    like: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Compute counts and sums by ``keys``, shuffling on the first key, which may be skewed.

    ``rows`` is read twice and should be a scan or a checkpoint. With ``once_per``, rows are
    deduplicated by that id, and aggregates may use their occurrence count, ``COPIES``. An expensive
    input is read only once if ``like`` is a scan or a sample with a similar key distribution.
    """
    hot_keys = _HotKeys.find(like or rows, keys[0], once_per)
    return hot_keys.add_up(hot_keys.subtotals(rows, once_per, keys[1:], aggs), keys)
