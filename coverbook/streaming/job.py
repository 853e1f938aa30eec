"""Shared streaming job infrastructure: checkpointing, state store and exactly-once sink."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coverbook.sources import files
from coverbook.sources.history_table import HistoryTable
from coverbook.sources.keyed_table import KeyedTable
from coverbook.sources.scratch import is_single_machine, staged_briefly

_STREAMING = "org.apache.spark.sql.execution.streaming"

# State grows with the number of ids, so keep it in RocksDB and checkpoint only the changelog.
# Tracking the total row count would cost an extra lookup on every state write.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Renames are already atomic on a mounted file system, so avoid the subprocesses that Spark's
# default checkpoint file manager spawns there when committing a file.
MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_START_LOCK = threading.Lock()


@contextmanager
def _apply_default_settings(spark: SparkSession, folder: str) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so a starting query inherits them."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if files.qualify_path(spark, folder).startswith("file:"):
        defaults |= MOUNTED_FOLDER_DEFAULTS
    if is_single_machine(spark):
        # Spark cannot coalesce state partitions, and the default 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables in ``folder``.

    A job recreated on the same folder resumes from the checkpoint. Spark may then replay the last
    micro-batch; the tables detect this by its version and skip it.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply streaming transformations with Spark-managed state. Defaults to the sole input."""
        (stream,) = streams
        return stream

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to what :meth:`absorb` needs. Defaults to the full batch."""
        return batch_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, version: int) -> None:
        """Apply a reduced micro-batch to the job's tables. Versions start at 1."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result from the stored tables as of the latest micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query. Without a trigger interval like ``"5 minutes"``, stop once caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _apply_default_settings(self.spark, self.folder):
            return (
                self.prepare(*streams)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", files.join(self.folder, "_checkpoint"))
                .foreachBatch(self._sink)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def table(self, name: str, *keys: str) -> KeyedTable:
        """Return a keyed table maintained by this job."""
        return KeyedTable(self.spark, files.join(self.folder, name), keys)

    def history(self, name: str, key: str | None = None) -> HistoryTable:
        """Return an append-only table maintained by this job."""
        return HistoryTable(self.spark, files.join(self.folder, name), key)

    def fixed(self, name: str, df: DataFrame) -> DataFrame:
        """Return a static lookup table, materialized once per job folder and then reused."""
        if files.is_complete(self.spark, files.join(self.folder, name)):
            return files.read_table(self.spark, self.folder, name, df.schema)
        return files.write_table(df, self.folder, name)

    def _sink(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging runs the stateful operators exactly once, even if the batch is reused. It also
        # gives the planner an accurate size, so small batches are broadcast in large-table joins.
        with staged_briefly(self.spark, self.condense(batch_df)) as staged_df:
            self.absorb(staged_df, batch_id + 1)
