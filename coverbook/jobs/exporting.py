"""Export tables as CSV."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from coverbook import schema
from coverbook.concurrency import run_concurrently
from coverbook.functions.arithmetic import integer_divide, total
from coverbook.sources.csv_tables import write_csv
from coverbook.sources.scratch import staged

# Grouping sets expand each value into a row as wide as the scan, so limit the columns per scan.
COLUMNS_PER_SCAN = 16

_COUNT_COLUMN = "_copies"


def _count_values(df: DataFrame) -> DataFrame:
    """Return one count row per column and distinct value, with the other columns set to null."""
    columns = df.columns
    value_count = F.count("*").alias(_COUNT_COLUMN)
    if len(columns) == 1:
        return df.groupBy(columns).agg(value_count)
    return df.groupingSets([[name] for name in columns], *columns).agg(value_count)


def _column_totals(table: str, field: StructField, row_count: Column) -> Column:
    """Build a column's control totals as an aggregate over :func:`_count_values`."""
    value = F.col(field.name)
    value_count = F.col(_COUNT_COLUMN)
    char_count = (
        total(F.length(value) * value_count)
        if field.dataType == schema.TEXT
        else F.lit(None)
    )
    is_money = field.dataType == schema.MONEY
    amount = total(value * value_count.cast("decimal(18)")) if is_money else F.lit(None)
    return F.struct(
        F.lit(table).alias("tabela"),
        F.lit(field.name).alias("coluna"),
        row_count.alias("linhas"),
        (row_count - total(F.when(value.isNotNull(), value_count))).alias("nulos"),
        F.count(value).alias("distintos"),
        char_count.cast("long").alias("caracteres"),
        amount.cast("decimal(38,2)").alias("soma"),
    )


def _compute_scan_totals(table: str, df: DataFrame) -> DataFrame:
    """Compute control totals for all columns of ``df`` in a single scan."""
    # Every row is counted once for each of its columns.
    row_count = integer_divide(total(_COUNT_COLUMN), len(df.columns))
    column_totals = F.array(
        *(_column_totals(table, field, row_count) for field in df.schema)
    )
    return (
        _count_values(df)
        .agg(column_totals.alias("columns"))
        .select(F.inline("columns"))
    )


def compute_control_totals(table: str, df: DataFrame) -> DataFrame:
    """Compute per-column control totals that let a recipient verify a table is complete.

    The first column is the id, whose cardinality is close to the row count. It is aggregated
    separately to keep the largest hash tables one column wide. The totals are materialized
    eagerly, so they stay valid if the table's files are overwritten.
    """
    key, *non_key_cols = df.columns
    offsets = range(0, len(non_key_cols), COLUMNS_PER_SCAN)
    column_batches = [
        [key],
        *(non_key_cols[offset : offset + COLUMNS_PER_SCAN] for offset in offsets),
    ]
    totals = (
        _compute_scan_totals(table, df.select(columns)) for columns in column_batches
    )
    return staged(reduce(DataFrame.union, totals).coalesce(1))


def export_tables(tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Write or overwrite one CSV directory per table and return the control totals.

    The totals are computed by reading the files back, so they also verify the export.
    """
    spark = next(iter(tables.values())).sparkSession

    def export_table(name: str) -> DataFrame:
        return compute_control_totals(name, write_csv(tables[name], output_dir, name))

    return reduce(
        DataFrame.union, run_concurrently(spark, tables, export_table).values()
    )


def placeholder_name() -> Column:
    """Return a masked customer name derived only from the customer id."""
    return F.concat(F.lit("Cliente_"), "cliente_id")


def export_masked_customers(customers_df: DataFrame, output_dir: str) -> DataFrame:
    """Export customers as CSV with id-based placeholder names, and return the rows as read back.

    The real names are never read.
    """
    return write_csv(
        customers_df.withColumn("nome", placeholder_name()),
        output_dir,
        schema.CUSTOMERS,
    )
