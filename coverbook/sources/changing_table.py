"""A snapshot kept current by CDC events that may be late, duplicated or out of order.

The latest change wins, ordered by ``alterado_em`` and then ``movimento_id``. Deletes are kept as
tombstones, so a late-arriving older change cannot restore a deleted row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.functions.predicates import is_delete, known
from coverbook.sources import files
from coverbook.sources.keyed_table import KeyedTable

INITIAL_VERSION = 0


class CdcTable:
    """A policies or claims table maintained by CDC, stored under its table name in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, table: str) -> None:
        self.key, *self._columns = schema.SCHEMAS[table].names
        self._stored = KeyedTable(spark, files.join(folder, table), [self.key])

    @property
    def version(self) -> int | None:
        """The version of the last merged batch."""
        return self._stored.version

    def load(self, snapshot: DataFrame) -> None:
        """Load the deduplicated initial snapshot, unless the table is already initialised."""
        # Nulls sort first, so any change takes precedence over the snapshot.
        null_sequence_columns = {
            "alterado_em": F.lit(None).cast(schema.TIME),
            "movimento_id": F.lit(None).cast(schema.INTEGER),
        }
        initial_rows = self.deciding(snapshot.withColumns(null_sequence_columns))
        null_row = F.lit(None).cast(initial_rows.schema["row"].dataType)
        self._stored.upsert(
            initial_rows.withColumn("replaced", null_row), INITIAL_VERSION
        )

    def deciding(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key, in the format that :meth:`merge` expects."""
        sequence = F.struct("alterado_em", "movimento_id")
        row = F.struct(*self._columns)
        if "operacao" in changes.columns:
            row = F.when(~is_delete(), row)
        return changes.groupBy(self.key).agg(
            F.max(sequence).alias("made"), F.max_by(row, sequence).alias("row")
        )

    def merge(self, latest_changes: DataFrame, version: int) -> None:
        """Upsert the changes that are newer than the stored rows, each with its before image."""
        existing = self._stored.read(among=latest_changes).select(
            self.key, F.col("made").alias("known"), F.col("row").alias("replaced")
        )
        is_newer = F.col("known").isNull() | (F.col("made") > F.col("known"))
        updates = (
            latest_changes.join(existing, self.key, "left")
            .filter(is_newer)
            .drop("known")
        )
        self._stored.upsert(updates, version)

    def last_difference(self) -> DataFrame:
        """Return the last batch's delta: added rows with ``sign`` 1 and removed rows with -1.

        Applying it after every batch updates aggregates incrementally, without a table scan.
        """
        images = (
            F.struct(F.col(image).alias("image"), F.lit(sign).alias("sign"))
            for image, sign in (("row", 1), ("replaced", -1))
        )
        return (
            self._stored.batch(self.version)
            .select(F.inline(F.array(*images)))
            .filter(known("image"))
            .select("image.*", "sign")
        )

    def read(self) -> DataFrame:
        """Return the current rows, each with the timestamp of its latest change, if any."""
        current_rows = self._stored.read().filter(known("row"))
        return current_rows.select(self.key, "row.*", "made.alterado_em")
