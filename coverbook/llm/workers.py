"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import coverbook
from coverbook.llm.columns import empty_if_null
from coverbook.sources import files
from coverbook.sources.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]

EXCERPT_CHARS = 4096

_supplied = weakref.WeakSet()
_supplying = threading.Lock()


def _build_library_archive(spark: SparkSession) -> str:
    package_dir = Path(coverbook.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = files.join(scratch_folder(spark, "code"), "coverbook-workers.zip")
    file_system, hadoop_path = files.resolve_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(buffer.getvalue())
    return path


def ship_library_to_executors(spark: SparkSession) -> None:
    """Ship the library to executors once per application, so they do not need it installed."""
    with _supplying:
        if spark.sparkContext not in _supplied:
            spark.sparkContext.addPyFile(_build_library_archive(spark))
            _supplied.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this package to the executors."""
    ship_library_to_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def sample_excerpts(documents: DataFrame, count: int) -> pa.Array:
    """Sample at most ``count`` excerpts of up to ``EXCERPT_CHARS`` characters across the corpus.

    The sample is used only to tune caches and partitioning, and never affects results.
    """
    text = empty_if_null("text")
    num_chunks = F.floor(F.length(text) / EXCERPT_CHARS) + 1
    start = F.pmod(F.xxhash64("doc_id"), num_chunks) * EXCERPT_CHARS + 1
    sample = documents.sample(
        fraction=min(1.0, count / max(documents.count(), 1)), seed=0
    )
    excerpts = sample.select(F.substring(text, start.cast("int"), F.lit(EXCERPT_CHARS)))
    return excerpts.limit(count).toArrow().column(0).combine_chunks()
