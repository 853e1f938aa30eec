"""Standardization of labels such as ``PAGO`` or ``Saude``, which exact-match filters would miss."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.functions.predicates import holds
from coverbook.functions.text import fold_case_and_accents, folded_label
from coverbook.sources.book import Book

STANDARD_LABELS = {
    schema.CUSTOMERS: {"estado": schema.STATES, "segmento": schema.SEGMENTS},
    schema.POLICIES: {"ramo": schema.LINES, "status": schema.POLICY_STATUSES},
    schema.CLAIMS: {"status": schema.CLAIM_STATUSES},
    schema.PAYMENTS: {"status": schema.PAYMENT_STATUSES},
}


def standard_label(column: str, labels: Sequence[str]) -> Column:
    """Return the matching standard label or null, ignoring case, accents and surrounding spaces."""
    value = F.col(column)
    label_lookup = F.map_from_arrays(
        F.lit([fold_case_and_accents(label) for label in labels]), F.lit(list(labels))
    )
    # Fast path: nearly all values are already standard and can skip normalization.
    return F.when(value.isin(*labels), value).otherwise(
        F.try_element_at(label_lookup, folded_label(value))
    )


def standardize_labels(df: DataFrame, table_name: str) -> DataFrame:
    """Replace labels with their standard form, leaving unmatched values unchanged."""
    return df.withColumns(
        {
            column: F.coalesce(standard_label(column, labels), column)
            for column, labels in STANDARD_LABELS[table_name].items()
        }
    )


def label_report(df: DataFrame, table_name: str) -> DataFrame:
    """Report each distinct value in the label columns with its standard form and row count."""
    value_counts = (
        df.groupBy(F.col(column).alias("valor"))
        .count()
        .select(
            F.lit(table_name).alias("tabela"),
            F.lit(column).alias("coluna"),
            "valor",
            standard_label("valor", labels).alias("padrao"),
            F.col("count").alias("linhas"),
        )
        for column, labels in STANDARD_LABELS[table_name].items()
    )
    is_changed = holds(F.col("padrao") != F.col("valor"))
    return reduce(DataFrame.unionByName, value_counts).withColumn(
        "alterado", is_changed
    )


def standardize_book(book: Book, output_dir: str) -> DataFrame:
    """Write the four tables to a new book with standard labels, and report what was changed."""
    tables = {name: book.table(name) for name in STANDARD_LABELS}
    book.revised(output_dir).write(
        {name: standardize_labels(tables[name], name) for name in tables}
    )
    return reduce(
        DataFrame.unionByName, (label_report(tables[name], name) for name in tables)
    )
