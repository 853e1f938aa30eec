"""Top-N selection and global row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.sources.scratch import checkpoint

MAX_SMALL_LIMIT = 10_000


def is_small_limit(limit: int | None) -> bool:
    """Return whether a top-N result of this size is safe to broadcast and to rank in one task."""
    return limit is not None and limit <= MAX_SMALL_LIMIT


def take_top_n(
    rows: DataFrame, order_by: Sequence[Column | str], limit: int | None
) -> DataFrame:
    """Return the first ``limit`` rows in order, or all rows without a global sort if it is None."""
    return rows if limit is None else rows.orderBy(*order_by).limit(limit)


def with_row_number(sorted_rows: DataFrame, name: str) -> DataFrame:
    """Prepend a 1-based row number column to already sorted rows, without reshuffling them.

    Each partition numbers its own rows, then adds an offset for the rows in preceding partitions.
    The offset table has one row per partition.
    """
    id_columns = {
        "_part": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    tagged = checkpoint(sorted_rows.withColumns(id_columns))
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy("_part"))
    offsets = tagged.groupBy("_part").agg(
        (cumulative_count - F.max("_serial")).alias("_shift")
    )
    row_number = F.col("_serial") + F.col("_shift")
    return tagged.join(F.broadcast(offsets), "_part").select(
        row_number.alias(name), *sorted_rows.columns
    )
