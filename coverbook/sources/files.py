"""File and directory utilities for any Hadoop-compatible file system."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"

_SPARK_OUTPUT_PREFIXES = ("part-", "_", ".")


def join(folder: str, *parts: str) -> str:
    """Join path components with forward slashes, so URIs are also supported."""
    return posixpath.join(str(folder), *parts)


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a ``path:size:mtime`` fingerprint to detect a replaced file or directory contents."""
    fs, hadoop_path = resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return f"{status.getPath().toString()}:{size}:{status.getModificationTime()}"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the success marker of a committed Spark write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def file_count(rows: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names from the JVM."""
    return len(rows._jdf.inputFiles())


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a file stream reader that overrides Spark's default of skipping week-old files."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the Parquet table ``name`` in ``folder``. Pass ``schema`` to skip schema inference."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(join(folder, name))


def output_path(spark: SparkSession, folder: str, name: str, *partitions: str) -> str:
    """Return the path for table ``name`` in ``folder`` after checking it is safe to overwrite.

    A write replaces everything at the path, so this raises if it contains anything other than
    Spark output. For a partitioned table, pass the partition directory prefixes as ``partitions``.
    """
    if not name or "/" in name or name.startswith("."):
        raise ValueError(f"Not a table name: {name!r}")
    path = join(folder, name)
    for entry in list_names(spark, path):
        if not entry.startswith(_SPARK_OUTPUT_PREFIXES + partitions):
            raise FileExistsError(
                f"{path} holds {entry}, which no earlier run has written."
            )
    return path


def write_table(rows: DataFrame, folder: str, name: str, **options) -> DataFrame:
    """Create or overwrite the Parquet table ``name`` in ``folder``, then read it back."""
    spark = rows.sparkSession
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.options(**options).parquet(
        output_path(spark, folder, name), mode="overwrite"
    )
    return read_table(spark, folder, name, rows.schema)
