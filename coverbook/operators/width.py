"""Scale the shuffle partition count (width) with input size to keep per-task memory bounded.

Spark never exceeds the session's configured partition count, and coalesces partitions by compressed
size. Narrow rows take many times that size in a hash table or a sort, so this module sizes
partitions by row count instead.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Width:
    """The number of shuffle tasks; None when the input is small enough for Spark's default."""

    tasks: int | None

    @classmethod
    def for_rows(cls, spark: SparkSession, count: float) -> "Width":
        """Return the width for about ``count`` rows, never below the session's partition count."""
        required = math.ceil(count / ROWS_PER_TASK)
        configured = get_shuffle_partitions(spark)
        # Spark may coalesce partitions down to one per core.
        min_partitions = min(configured, spark.sparkContext.defaultParallelism)
        initial = int(spark.conf.get(INITIAL_PARTITIONS_SETTING, None) or 0)
        return cls(
            max(required, configured, initial) if required > min_partitions else None
        )

    @classmethod
    def of(cls, *tables: DataFrame) -> "Width":
        """Return the width for the tables' combined rows. The tables should be cheap to count."""
        return cls.for_rows(
            tables[0].sparkSession, sum(table.count() for table in tables)
        )

    def spread(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition, if needed, for a grouping, join or window by non-skewed ``keys``."""
        return rows.repartition(self.tasks, *keys) if self.tasks else rows
