"""Clean raw extracts: deduplicate rows, standardize labels and enforce referential integrity.

Every input row gets a disposition (``destino``): kept (``mantida``), duplicate (``copia``), orphan
with a null or unmatched foreign key (``orfa``), or child of an orphan (``cascata``).
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.concurrency import run_concurrently
from coverbook.functions.arithmetic import total
from coverbook.operators.skew import (
    COPIES,
    KeySample,
    salted_join,
    find_orphans,
    aggregate_by,
)
from coverbook.plans.quality.labels import standardize_labels
from coverbook.sources.book import Book
from coverbook.sources.scratch import staged

KEPT = "mantida"
COPY = "copia"
ORPHAN = "orfa"
CASCADE = "cascata"
QUARANTINE_TABLE = "registros_quarentena"


class BookIntegrityError(ValueError):
    """Raised when the tables to be published violate a primary or foreign key constraint."""


def _sample_table_keys(book: Book, table: str) -> KeySample:
    foreign_keys = [schema.parent_key(table)] if table in schema.PARENT_TABLES else []
    return KeySample.of(book.table(table), schema.key(table), *foreign_keys)


def _join_parents(
    df: DataFrame, table: str, parent_df: DataFrame, sample: KeySample
) -> DataFrame:
    """Classify rows by parent. Duplicates share a join key, so the same shuffle counts them."""
    foreign_key = schema.parent_key(table)
    parent_disposition = F.col("parent")
    disposition = (
        F.when(parent_disposition.isNull(), ORPHAN)
        .when(parent_disposition == KEPT, KEPT)
        .otherwise(CASCADE)
    )
    lookup_df = parent_df.select(foreign_key, F.col("destino").alias("parent"))
    joined_df = salted_join(
        df, lookup_df, foreign_key, "left", schema.key(table), counted=True, like=sample
    )
    return joined_df.select(
        *df.columns, F.col(COPIES).alias("linhas"), disposition.alias("destino")
    )


def _classify_rows(
    book: Book, samples: Mapping[str, KeySample]
) -> dict[str, DataFrame]:
    """Return each table's distinct rows with a count (``linhas``) and disposition (``destino``)."""
    standardized_tables = {
        table: standardize_labels(book.table(table), table)
        for table in schema.CORE_TABLES
    }
    customers_df = standardized_tables[schema.CUSTOMERS]
    row_count = F.count("*").alias("linhas")
    customer_counts_df = aggregate_by(
        customers_df, customers_df.columns, row_count, like=samples[schema.CUSTOMERS]
    )
    tables = {
        schema.CUSTOMERS: staged(customer_counts_df).withColumn("destino", F.lit(KEPT))
    }
    for table, parent in schema.PARENT_TABLES.items():
        tables[table] = staged(
            _join_parents(
                standardized_tables[table], table, tables[parent], samples[table]
            )
        )
    return tables


def _build_quarantine_entries(table: str, classified_df: DataFrame) -> DataFrame:
    """Build one entry for a row's duplicates, and one for the row itself if it is rejected."""
    duplicate_count = F.col("linhas") - 1
    is_rejected = F.col("destino") != KEPT
    entries = F.stack(
        F.lit(2),
        duplicate_count,
        F.lit(COPY),
        is_rejected.cast("long"),
        F.col("destino"),
    )
    columns = [F.lit(table).alias("tabela"), *schema.SCHEMAS[table].names]
    return (
        classified_df.filter((duplicate_count > 0) | is_rejected)
        .select(*columns, entries.alias("linhas", "destino"))
        .filter(F.col("linhas") > 0)
    )


def _validate_integrity(
    clean_tables: Mapping[str, DataFrame], table: str, sample: KeySample
) -> None:
    df, key = clean_tables[table], schema.key(table)
    key_counts_df = aggregate_by(
        df.select(key), [key], F.count("*").alias("count"), like=sample
    )
    if duplicate := key_counts_df.filter(F.col("count") > 1).first():
        raise BookIntegrityError(
            f"Different rows of {table} share {key} {duplicate[key]}."
        )
    if table in schema.PARENT_TABLES:
        parent_df = clean_tables[schema.PARENT_TABLES[table]]
        foreign_key = schema.parent_key(table)
        if orphan := find_orphans(
            df.select(key, foreign_key), parent_df, foreign_key, like=sample
        ).first():
            raise BookIntegrityError(
                f"The row of {table} with {key} {orphan[key]} has no parent."
            )


def _build_reconciliation(stored_tables: Mapping[str, DataFrame]) -> DataFrame:
    entries_df = stored_tables[QUARANTINE_TABLE]
    for table in schema.CORE_TABLES:
        audit_cols = {
            "tabela": F.lit(table),
            "destino": F.lit(KEPT),
            "linhas": F.lit(1),
        }
        entries_df = entries_df.unionByName(
            stored_tables[table].withColumns(audit_cols), allowMissingColumns=True
        )
    amount = F.coalesce("premio_anual", "valor_pago", "valor") * F.col("linhas").cast(
        "decimal(18)"
    )
    return entries_df.groupBy("tabela", "destino", "status").agg(
        F.sum("linhas").alias("linhas"), total(amount).alias("valor")
    )


def publish_clean_book(book: Book, output_dir: str) -> DataFrame:
    """Write or overwrite the four clean tables and the quarantine table, and reconcile every row.

    The quarantine table stores each excluded row in full, with its source table, ``destino`` and
    row count (``linhas``). Nothing is published unless the clean tables have unique ids and no
    orphans. Returns totals of the written data by table, ``destino`` and status.
    """
    target = book.revised(output_dir)
    samples = run_concurrently(
        book.spark, schema.CORE_TABLES, lambda table: _sample_table_keys(book, table)
    )
    classified_tables = _classify_rows(book, samples)
    clean_tables = {
        table: df.filter(F.col("destino") == KEPT).drop("linhas", "destino")
        for table, df in classified_tables.items()
    }
    run_concurrently(
        book.spark,
        clean_tables,
        lambda table: _validate_integrity(clean_tables, table, samples[table]),
    )
    quarantine_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            _build_quarantine_entries(table, df)
            for table, df in classified_tables.items()
        ),
    )
    return _build_reconciliation(
        target.write(clean_tables | {QUARANTINE_TABLE: quarantine_df})
    )
