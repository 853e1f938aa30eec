"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coverbook.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder inside the one that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        files.qualify_path(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(
            _delete_on_exit(spark, tempfile.mkdtemp(prefix="coverbook-"))
        )
    return sc.getCheckpointDir()


def _delete_on_exit(spark: SparkSession, folder: str) -> str:
    fs, hadoop_path = files.resolve_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def _create_folder(spark: SparkSession, prefix: str) -> str:
    folder = files.join(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    files.make_folder(spark, folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return _delete_on_exit(spark, _create_folder(spark, prefix))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputing it in plans that read it several times."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but backed by a Parquet table, which suits iterative algorithms.

    A checkpoint inherits its source plan's size estimate, and each self-join squares that estimate.
    A Parquet table resets the estimate to its actual size, and counting it reads only the footers.
    """
    return files.write_table(rows, scratch_folder(rows.sparkSession, "stage"), "rows")


@contextmanager
def staged_briefly(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`staged`, but read through ``spark`` and deleted when the context exits."""
    folder = _create_folder(spark, "stage")
    try:
        rows.write.parquet(files.join(folder, "rows"))
        yield files.read_table(spark, folder, "rows", rows.schema)
    finally:
        fs, hadoop_path = files.resolve_path(spark, folder)
        fs.delete(hadoop_path, True)
