"""An append-only Parquet table with exactly-once batch writes and tiered compaction.

Each batch is written to its own directory. Every ``FAN_IN`` batches are compacted into one run,
every ``FAN_IN`` such runs into a larger one, and so on. Both the number of directories per read and
the number of rewrites per row therefore grow logarithmically with the number of batches.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coverbook.sources import files
from coverbook.sources.clustering import (
    BUCKET_COLUMN,
    build_pruning_filter,
    write_clustered,
)

FAN_IN = 8


def _run_folder_name(first: int, last: int) -> str:
    """Return a run's directory name, which sorts after the runs it was compacted from."""
    return f"{last:020d}-{last - first + 1:020d}"


def _parse_version_range(name: str) -> range:
    last, run_length = map(int, name.split("-"))
    return range(last - run_length + 1, last + 1)


class HistoryTable:
    """An append-only table of batches, versioned sequentially from 1.

    If ``key`` is given, rows are clustered by it for efficient selective lookups.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.key = key
        self._schema: StructType | None = None
        self._written: set[str] = set()

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if nothing has been committed."""
        return next(
            (_parse_version_range(name)[-1] for name in self._live_names()), None
        )

    def append(self, rows: DataFrame, version: int) -> None:
        """Append a batch unless it is already committed, then run any compaction that is due."""
        if version > (self.version or 0):
            self._write(rows, _run_folder_name(version, version))
        run_length = 1
        while version % (run_length * FAN_IN) == 0:
            run_length *= FAN_IN
        if run_length > 1:
            self._fold(version - run_length + 1, version)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruning the scan to the keys in ``near``.

        Pruning is approximate, so rows with other keys may also be returned.
        """
        run_names = list(self._live_names())
        if not run_names:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder} yet.")
        df = self._scan(run_names)
        if near is not None:
            df = df.filter(build_pruning_filter(near, [self.key], df.schema))
        return df.drop(BUCKET_COLUMN)

    def _live_names(self) -> Iterator[str]:
        """Yield the names of committed runs not superseded by compaction, newest first."""
        min_covered_version = float("inf")
        for name in reversed(files.list_names(self.spark, self.folder)):
            is_needed = _parse_version_range(name)[-1] < min_covered_version
            if is_needed and files.is_complete(
                self.spark, files.join(self.folder, name)
            ):
                min_covered_version = _parse_version_range(name)[0]
                yield name

    def _scan(self, run_names: Sequence[str]) -> DataFrame:
        paths = [files.join(self.folder, name) for name in run_names]
        self._schema = self._schema or self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _write(self, rows: DataFrame, name: str) -> None:
        if self.key:
            self._schema = write_clustered(rows, [self.key], self.folder, name).schema
        else:
            self._schema = files.write_table(rows, self.folder, name).schema
        self._written.add(name)

    def _fold(self, first: int, last: int) -> None:
        """Compact a version range into one run and delete stale directories this instance wrote.

        Newly superseded directories are retained until the next compaction for in-flight readers.
        """
        live_runs = list(self._live_names())
        input_runs = [
            name for name in live_runs if first <= _parse_version_range(name)[0] <= last
        ]
        if len(input_runs) < 2:
            return
        df = self._scan(input_runs)
        self._write(
            df.hint("rebalance", BUCKET_COLUMN) if self.key else df,
            _run_folder_name(first, last),
        )
        for stale_run in self._written - {*live_runs, _run_folder_name(first, last)}:
            self._written.remove(stale_run)
            fs, hadoop_path = files.resolve_path(
                self.spark, files.join(self.folder, stale_run)
            )
            fs.delete(hadoop_path, True)
