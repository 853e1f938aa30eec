"""A versioned Parquet table with exactly-once upserts on any file system.

Each batch is written to its own directory and becomes visible only once the write is committed.
Partial writes are therefore ignored, and replayed batches are detected and skipped.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverbook.sources import files
from coverbook.sources.clustering import (
    BUCKET_COLUMN,
    build_pruning_filter,
    write_clustered,
)

UPSERTS_PER_SNAPSHOT = 16

# Directories are named `<version>-<kind>`. A snapshot sorts after the changes compacted into it.
_CHANGES, _SNAPSHOT = "changes", "snapshot"
_VERSION_COLUMN = "_version"


def _version_folder_name(version: int, kind: str) -> str:
    return f"{version:020d}-{kind}"


class KeyedTable:
    """A merge-on-read table with one current row per key: the latest snapshot plus later upserts.

    Upserts write only the changed rows and are periodically compacted into a new snapshot.
    Rows are clustered by key, so a small batch scans only a fraction of a large table.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self._schema: StructType | None = None
        self._written: list[str] = []

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if nothing has been committed."""
        return next((int(name.partition("-")[0]) for name in self._live_names()), None)

    def has(self, version: int) -> bool:
        """Return whether ``version`` is already committed."""
        latest_version = self.version
        return latest_version is not None and version <= latest_version

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the keys in ``among``."""
        dir_names = list(self._live_names())
        if not dir_names:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder} yet.")
        *delta_dirs, base_dir = dir_names
        pruning_filter = (
            None
            if among is None
            else build_pruning_filter(among, self.keys, self._stored_schema(base_dir))
        )

        def scan_matching(names: Sequence[str]) -> DataFrame:
            df = self._scan(names, pruning_filter)
            return df if among is None else df.join(among, self.keys, "left_semi")

        if not delta_dirs:
            return scan_matching(dir_names).drop(_VERSION_COLUMN)
        rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION_COLUMN))
        )
        changed_df = (
            scan_matching(delta_dirs)
            .withColumn("_age", rank)
            .filter(F.col("_age") == 1)
        )
        unchanged_df = scan_matching([base_dir]).join(
            self._scan(delta_dirs, pruning_filter), self.keys, "left_anti"
        )
        return changed_df.drop("_age").unionByName(unchanged_df).drop(_VERSION_COLUMN)

    def batch(self, version: int) -> DataFrame:
        """Return the rows upserted at ``version``, which must be recent enough to be retained."""
        return self._scan([_version_folder_name(version, _CHANGES)]).drop(
            _VERSION_COLUMN
        )

    def replace(self, rows: DataFrame, version: int) -> None:
        """Replace the table contents with ``rows``."""
        if not self.has(version):
            self._write_snapshot(rows, version)

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows`` by key. Keys must be unique and non-null."""
        if self.has(version):
            return
        self._write(rows, version, _CHANGES)
        if len(list(self._live_names())) > UPSERTS_PER_SNAPSHOT:
            self._write_snapshot(self.read(), version)

    def add(self, amounts: DataFrame, version: int) -> None:
        """Increment the stored non-key columns by ``amounts``, rewriting only the affected rows."""
        if self.version is not None:
            amounts = amounts.unionByName(self.read(among=amounts))
        self.upsert(self._summed(amounts), version)

    def add_to_summary(self, amounts: DataFrame, version: int) -> None:
        """Like :meth:`add`, for a table small enough to rewrite in full. Keys may be null."""
        if self.version is not None:
            amounts = amounts.unionByName(self.read())
        self.replace(self._summed(amounts), version)

    def _summed(self, amounts: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in amounts.columns if name not in self.keys
        )
        # Each sum widens decimal precision, so cast back to keep one schema across all versions.
        casts = {
            field.name: F.col(field.name).cast(field.dataType)
            for field in amounts.schema
        }
        return amounts.groupBy(*self.keys).agg(*sums).withColumns(casts)

    def _live_names(self) -> Iterator[str]:
        """Yield committed directory names, newest first, ending with the latest snapshot."""
        for name in reversed(files.list_names(self.spark, self.folder)):
            if files.is_complete(self.spark, files.join(self.folder, name)):
                yield name
                if name.endswith(_SNAPSHOT):
                    return

    def _stored_schema(self, name: str) -> StructType:
        self._schema = (
            self._schema or files.read_table(self.spark, self.folder, name).schema
        )
        return self._schema

    def _scan(self, dir_names: Sequence[str], near: Column | None = None) -> DataFrame:
        paths = [files.join(self.folder, name) for name in dir_names]
        df = self.spark.read.schema(self._stored_schema(dir_names[0])).parquet(*paths)
        return (df if near is None else df.filter(near)).drop(BUCKET_COLUMN)

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        versioned_df = rows.withColumn(_VERSION_COLUMN, F.lit(version).cast("long"))
        self._schema = write_clustered(
            versioned_df, self.keys, self.folder, _version_folder_name(version, kind)
        ).schema
        self._written.append(_version_folder_name(version, kind))

    def _write_snapshot(self, rows: DataFrame, version: int) -> None:
        """Write a snapshot, then delete stale directories written by this instance.

        Newly superseded directories are retained until the next snapshot for in-flight readers.
        Directories from previous job runs are never deleted.
        """
        oldest_live_dir = min(self._live_names(), default="")
        self._write(rows, version, _SNAPSHOT)
        while self._written[0] < oldest_live_dir:
            stale_path = files.join(self.folder, self._written.pop(0))
            fs, hadoop_path = files.resolve_path(self.spark, stale_path)
            fs.delete(hadoop_path, True)
