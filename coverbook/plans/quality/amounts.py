"""Clamping of implausible amounts and durations to their allowed ranges."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import clamp, total
from coverbook.schema import VALUE_RANGES
from coverbook.sources.book import Book


def clamp_values(df: DataFrame, table_name: str) -> DataFrame:
    """Clamp out-of-range values to the nearest bound. No rows are dropped."""
    ranges = VALUE_RANGES[table_name]
    return df.withColumns({column: clamp(column, *ranges[column]) for column in ranges})


def clamping_report(df: DataFrame, table_name: str) -> DataFrame:
    """Report each column's out-of-range counts and its total before and after clamping."""
    # Multiplying by a decimal prevents integer sums from overflowing.
    decimal_one = F.lit(1).cast("decimal(1,0)")
    column_stats = (
        F.struct(
            F.lit(table_name).alias("tabela"),
            F.lit(column).alias("coluna"),
            F.count(column).alias("valores"),
            F.count_if(F.col(column) < low).alias("abaixo"),
            F.count_if(F.col(column) > high).alias("acima"),
            total(F.col(column) * decimal_one)
            .cast("decimal(38,2)")
            .alias("soma_original"),
            total(clamp(column, low, high))
            .cast("decimal(38,2)")
            .alias("soma_limitada"),
        )
        for column, (low, high) in VALUE_RANGES[table_name].items()
    )
    return df.agg(F.array(*column_stats).alias("findings")).select(F.inline("findings"))


def clamp_book(book: Book, output_dir: str) -> DataFrame:
    """Write clamped policies, claims and instalments to a new book, and report the effect."""
    tables = {name: book.table(name) for name in VALUE_RANGES}
    book.revised(output_dir).write(
        {name: clamp_values(tables[name], name) for name in tables}
    )
    return reduce(
        DataFrame.unionByName, (clamping_report(tables[name], name) for name in tables)
    )
