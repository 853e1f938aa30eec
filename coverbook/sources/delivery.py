"""Parse delivered CSV files into valid records and rejected lines.

Records never span lines, so files of any size are splittable. Headers are detected by content
rather than position, so a file without one loses no records. Columns are mapped by position, and
a file whose header orders them differently is rejected; use ``sources.headed_csv`` to read
such files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.concurrency import run_concurrently
from coverbook.functions import csv_syntax
from coverbook.functions.predicates import known
from coverbook.sources import files
from coverbook.sources.scratch import scratch_folder

LINES_PER_PART = 1_000_000

# These characters are percent-encoded in restored part files.
_ESCAPES = {"%": "%25", "\r": "%0D", "\n": "%0A"}


class HeaderError(ValueError):
    """A file's header does not match its table's schema."""


@dataclass(frozen=True)
class Delivery:
    """An input folder with a ``<table>.csv`` file or a ``<table>`` folder of CSVs per table."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return a table's input path, or raise ``FileNotFoundError`` if it is missing."""
        for name in (f"{table}.csv", table):
            if files.exists(self.spark, files.join(self.folder, name)):
                return files.join(self.folder, name)
        raise FileNotFoundError(
            f"No input for table {table}: expected {table}.csv or a folder {table} in {self.folder}"
        )

    def lines(self, table: str) -> DataFrame:
        """Read a table's raw lines as ``caminho`` (path), ``arquivo`` (file name) and ``texto``."""
        return self._named(self.spark.read.text(self.path(table)))

    def arriving_lines(self, table: str, files_per_batch: int) -> DataFrame:
        """Return :meth:`lines` as a stream, for a table whose folder keeps receiving new files."""
        return self._named(
            files.file_stream_reader(self.spark, files_per_batch).text(self.path(table))
        )

    def register_views(self) -> None:
        """Register the core tables' valid records as temporary views over the CSV files."""
        for table in schema.CORE_TABLES:
            parsed = parse_lines(self.lines(table), table)
            validate_header_order(parsed, table)
            select_valid_records(parsed).drop("arquivo").createOrReplaceTempView(table)

    def _named(self, text: DataFrame) -> DataFrame:
        encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        return text.select(
            F.col("_metadata.file_path").alias("caminho"),
            F.url_decode(encoded_name).alias("arquivo"),
            F.col("value").alias("texto"),
        )


class RestoredDelivery(Delivery):
    """Archived lines restored as CSV part files with a header and a leading source file column.

    The original headers are not restored, and ``caminho`` is always null.
    """

    def _named(self, text: DataFrame) -> DataFrame:
        quoted_name = F.substring_index("value", ",", 1)
        line = F.substr("value", F.length(quoted_name) + 2)
        for char, escaped in reversed(_ESCAPES.items()):
            line = F.replace(line, F.lit(escaped), F.lit(char))
        return text.filter(F.col("value").startswith('"')).select(
            F.lit(None).cast("string").alias("caminho"),
            F.url_decode(F.btrim(quoted_name, F.lit('"'))).alias("arquivo"),
            line.alias("texto"),
        )


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse lines against the table's schema, validating each line once.

    Valid records have typed values and a null ``texto``. Other lines have null values and keep
    their ``texto``.
    """
    table_schema = schema.SCHEMAS[table]
    line = F.col("texto")
    fields = F.when(csv_syntax.is_record(line, table_schema), csv_syntax.fields(line))
    # The explode blocks predicate pushdown, which would repeat the validation in later filters.
    return lines.withColumn("fields", F.explode(F.array(fields))).select(
        *csv_syntax.cast_fields(F.col("fields"), table_schema),
        "arquivo",
        "caminho",
        F.when(F.isnull("fields"), line).alias("texto"),
    )


def select_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid typed records, with the source file name in ``arquivo``."""
    return parsed.filter(F.isnull("texto")).drop("caminho", "texto")


def validate_header_order(parsed: DataFrame, table: str) -> None:
    """Raise :class:`HeaderError` if a file's header lists the table's columns out of order."""
    table_schema = schema.SCHEMAS[table]
    line = F.col("texto")
    match_count = F.size(
        F.array_intersect(csv_syntax.fields(line), F.lit(table_schema.names))
    )
    is_invalid_header = (2 * match_count > len(table_schema)) & ~csv_syntax.is_header(
        line, table_schema
    )
    if header := parsed.filter(known("caminho", "texto") & is_invalid_header).first():
        raise HeaderError(
            f"{header.arquivo} is headed {header.texto}, so it must be loaded by header."
        )


def select_rejected_lines(parsed: DataFrame, table: str) -> DataFrame:
    """Return the rejected lines, each with its reason and per-file count in ``ocorrencias``.

    Each delivered file may have one header; additional headers are rejected.
    """
    reason = csv_syntax.rejection_reason(F.col("texto"), schema.SCHEMAS[table])
    is_header = csv_syntax.is_header(F.col("texto"), schema.SCHEMAS[table])
    # Only a file's few header variants share a window partition; other lines each get their own.
    header_window = Window.partitionBy(
        "caminho", "arquivo", F.when(~is_header, F.col("texto"))
    )
    is_first_variant = F.row_number().over(header_window.orderBy(F.desc("texto"))) == 1
    allowed_count = (is_header & is_first_variant & known("caminho")).cast("long")
    return (
        parsed.filter(known("texto"))
        .groupBy("caminho", "arquivo", "texto")
        .count()
        .select(
            F.lit(table).alias("tabela"),
            "arquivo",
            "texto",
            reason.alias("motivo"),
            (F.col("count") - allowed_count).alias("ocorrencias"),
        )
        .filter(F.col("ocorrencias") > 0)
    )


def _restored_line(table: str, lines_per_part: int) -> Column:
    """Prefix the escaped line with its source file name, and a header if it starts a part file."""
    line = F.col("texto")
    for char, escaped in _ESCAPES.items():
        line = F.replace(line, F.lit(char), F.lit(escaped))
    header = ",".join(["arquivo", *schema.SCHEMAS[table].names]) + "\n"
    is_first_in_part = F.monotonically_increasing_id() % 2**33 % lines_per_part == 0
    file_name_prefix = F.concat(F.lit('"'), F.url_encode("arquivo"), F.lit('",'))
    return F.concat(
        F.when(is_first_in_part, header).otherwise(""), file_name_prefix, line
    )


def restore_delivery(
    archive: DataFrame,
    tables: Sequence[str] = schema.CORE_TABLES,
    folder: str | None = None,
    min_parts: int = 1,
) -> Delivery:
    """Restore archived lines to CSV files with headers, for reprocessing.

    Each task writes the lines it reads, so there is no shuffle and the number of part files scales
    with the archive's size in bytes, not the number of source files. Output goes to scratch space
    unless ``folder`` is given. Tables that are already fully written there are skipped.
    """
    spark = archive.sparkSession
    folder = folder or scratch_folder(spark, "delivery")

    def restore_table(table: str) -> None:
        if files.is_complete(spark, files.join(folder, table)):
            return
        lines = archive.filter((F.col("tabela") == table) & (F.col("numero") != 1))
        lines_per_part = LINES_PER_PART
        if min_parts > 1:
            lines_per_part = min(lines_per_part, ceil(lines.count() / min_parts) or 1)
        writer = lines.select(_restored_line(table, lines_per_part)).write.mode(
            "overwrite"
        )
        writer.option("maxRecordsPerFile", lines_per_part).text(
            files.output_path(spark, folder, table)
        )

    run_concurrently(spark, tables, restore_table)
    return RestoredDelivery(spark, folder)
