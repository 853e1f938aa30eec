"""Read and write CSV tables with headers, using Spark's built-in CSV source.

Intended for trusted files, such as the library's own exports. For files that may contain
malformed lines, see ``sources.delivery``.
"""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from coverbook.sources import files

# Multiline CSV files are not splittable, so keep each one small enough for a single task.
ROWS_PER_FILE = 1_000_000

# Quotes are doubled rather than backslash-escaped, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_reader(spark: SparkSession, line_breaks: bool = False) -> DataFrameReader:
    """Return a reader configured for the library's CSV dialect.

    ``line_breaks`` enables multiline quoted fields in files with LF-terminated records. Such files
    are not splittable, so each is read by a single task.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    return reader.options(multiLine=True, lineSep="\n") if line_breaks else reader


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Read a CSV file or folder. Without a schema, an extra pass infers the types.

    The scan fails if a file's header differs from the schema in column names or order.
    """
    return csv_reader(spark, line_breaks).csv(
        str(path),
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        mode="FAILFAST",
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured for the library's CSV dialect, with a cap on rows per file."""
    return df.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE, emptyValue="", lineSep="\n"
    )


def write_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write or overwrite table ``name`` as CSV in ``folder``, and return it as read back.

    Nulls and empty strings are both written as empty fields. All other values round-trip unchanged.
    """
    path = files.output_path(df.sparkSession, folder, name)
    csv_writer(df).csv(path, mode="overwrite")
    return read_csv(df.sparkSession, path, df.schema, line_breaks=True)
