"""Sources for the streaming jobs."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from coverbook import schema
from coverbook.sources import files
from coverbook.sources.book import Book

REPLAY_BATCHES = 3
REPLAY_INPUT_DIR = "entrada"

# Caps the micro-batch size, and therefore the input per task, regardless of the backlog.
MAX_FILES_PER_BATCH = 1_000


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table's rows from Parquet files as they arrive in a directory."""
    return (
        files.file_stream_reader(spark, files_per_batch)
        .schema(schema.SCHEMAS[table])
        .parquet(str(folder))
    )


def batch_size(df: DataFrame, num_batches: int = REPLAY_BATCHES) -> int:
    """Return the files per batch needed to read ``df`` in about ``num_batches``, up to the cap."""
    return min(max(ceil(files.file_count(df) / num_batches), 1), MAX_FILES_PER_BATCH)


def replay_table(
    book: Book, table: str, job_folder: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a job.

    The table is read in place if it has enough files. Otherwise it is copied once into smaller
    files under the job's directory, so that a restarted job sees the same input files.
    """
    spark, source_df = book.spark, book.table(table)
    replay_dir = files.join(job_folder, REPLAY_INPUT_DIR)
    if not files.is_complete(spark, files.join(replay_dir, table)):
        if files.file_count(source_df) >= num_batches:
            return read_folder_stream(
                spark, book.path(table), table, batch_size(source_df, num_batches)
            )
        files.write_table(
            source_df,
            replay_dir,
            table,
            maxRecordsPerFile=ceil(source_df.count() / num_batches),
        )
    replay_df = files.read_table(spark, replay_dir, table, source_df.schema)
    return read_folder_stream(
        spark, files.join(replay_dir, table), table, batch_size(replay_df, num_batches)
    )
