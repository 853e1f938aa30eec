"""Read CSV files from external systems, mapping columns by each file's header.

Supports any column order, line breaks in quoted fields, LF or CRLF line endings, and amounts of any
scale. There is no quarantine: an invalid header or a value that cannot be cast fails the read.
Each file is read by a single task, so large tables should be delivered as multiple files.
"""

from collections import Counter
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from coverbook import schema
from coverbook.operators.skew import join_small_table
from coverbook.sources.csv_tables import csv_reader
from coverbook.sources.delivery import HeaderError
from coverbook.sources.scratch import staged

# The largest scale that still leaves room for the integer digits of an amount.
EXACT_AMOUNT_TYPE = DecimalType(38, 22)


def _read_cells(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read each record as its source ``file``, raw ``cells`` and a ``wrong_width`` flag."""
    cell_columns = [f"cell_{index}" for index in range(width)]
    raw_schema = StructType(
        [StructField(name, schema.TEXT) for name in [*cell_columns, "misfit"]]
    )
    reader = csv_reader(spark, line_breaks=True).schema(raw_schema)
    return reader.csv(path, header=False, columnNameOfCorruptRecord="misfit").select(
        F.col("_metadata.file_path").alias("file"),
        F.array(*cell_columns).alias("cells"),
        F.isnotnull("misfit").alias("wrong_width"),
    )


def _clean_header_name(name: Column) -> Column:
    return F.regexp_replace(name, '^\ufeff"?|"?\r?$', "")


def _build_header_error(
    raw_df: DataFrame, file: str, columns: list[str]
) -> HeaderError:
    (header,) = (
        raw_df.filter(F.col("file") == file)
        .select(F.transform("cells", _clean_header_name))
        .first()
    )
    name_counts = Counter(header)
    errors = [f"lacks {name}" for name in columns if not name_counts[name]]
    errors += [f"repeats {name}" for name in columns if name_counts[name] > 1]
    reason = " and ".join(errors) or "repeats a column or has an unknown one"
    return HeaderError(f"The header of {file} {reason}.")


def _extract_headers(raw_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each file's first record as ``header``, or null if any cell lacks a column name.

    Spark uses a sort-based aggregation to select an array value. To keep the sort small, records
    that cannot be headers are first reduced to one row per file, holding their earliest position.
    """

    def contains_column_name(index: int) -> Column:
        return reduce(or_, (F.col("cells")[index].contains(name) for name in columns))

    is_header_candidate = reduce(and_, map(contains_column_name, range(len(columns))))
    header = F.when(is_header_candidate & ~F.col("wrong_width"), F.col("cells"))
    return (
        raw_df.withColumn("serial", F.monotonically_increasing_id())
        .groupBy("file", header.alias("header"))
        .agg(F.min("serial").alias("serial"))
        .groupBy("file")
        .agg(F.min_by("header", "serial").alias("header"))
    )


def _resolve_column_positions(raw_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each file's validated ``header`` and the 1-based column positions as ``places``."""
    headers = staged(
        _extract_headers(raw_df, columns)
        .withColumn("names", F.transform("header", _clean_header_name))
        .withColumn(
            "places", F.array(*(F.array_position("names", name) for name in columns))
        )
    )
    is_invalid = F.isnull("header") | F.array_contains("places", 0)
    if invalid_header := headers.filter(is_invalid).first():
        raise _build_header_error(raw_df, invalid_header.file, columns)
    return headers.select("file", "header", F.col("places").cast("array<int>"))


def _cast_field(field: StructField, index: int, amounts: DecimalType) -> Column:
    position = F.col("places")[index]
    cell = F.element_at("cells", position)
    has_trailing_cr = F.element_at("header", position).endswith("\r")
    text = F.nullif(
        F.when(has_trailing_cr, F.regexp_replace(cell, r"\r\z", "")).otherwise(cell),
        F.lit(""),
    )
    value = text.try_cast(amounts if field.dataType == schema.MONEY else field.dataType)
    cast_error = F.raise_error(
        F.format_string(f"%s is no {field.name}, in %s.", text, "file")
    )
    return F.coalesce(value, F.when(text.isNotNull(), cast_error)).alias(field.name)


def read_by_header(
    spark: SparkSession, path: str, table: str, amounts: DecimalType = EXACT_AMOUNT_TYPE
) -> DataFrame:
    """Read a table's CSV files into typed columns in schema order. Empty strings become null.

    Raises :class:`HeaderError` unless every file's first record names each column exactly once.
    """
    table_schema = schema.SCHEMAS[table]
    raw_df = _read_cells(spark, path, len(table_schema))
    width_error = F.format_string(
        f"A record in %s has not {len(table_schema)} fields.", "file"
    )
    valid_cells = F.when(F.col("wrong_width"), F.raise_error(width_error)).otherwise(
        F.col("cells")
    )
    return (
        join_small_table(
            raw_df.withColumn("cells", valid_cells),
            _resolve_column_positions(raw_df, table_schema.names),
            "file",
        )
        .filter(F.col("cells") != F.col("header"))
        .select(
            *(
                _cast_field(field, index, amounts)
                for index, field in enumerate(table_schema)
            )
        )
    )
