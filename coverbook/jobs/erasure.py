"""Erase long-dormant customers and all their related records from a book."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.concurrency import run_concurrently
from coverbook.functions.predicates import holds, is_decided
from coverbook.jobs.progress import ResumableRun
from coverbook.operators.skew import salted_join
from coverbook.plans import links
from coverbook.sources.book import Book
from coverbook.sources.scratch import staged

ERASURE_LOG_TABLE = "registros_apagados"


def _select_activity(
    df: DataFrame, activity_date: Column, is_closed: Column, *extra_cols: str
) -> DataFrame:
    return df.select(
        "apolice_id", *extra_cols, activity_date.alias("day"), is_closed.alias("closed")
    )


def find_dormant_customers(book: Book, cutoff: date) -> DataFrame:
    """Return customers with ``ultima_atividade`` before ``cutoff`` and no open policy or claim.

    Activity includes the sign-up date and all policy, claim and instalment dates. A policy is open
    unless cancelled or expired, and a claim unless decided. Customers with no dates are retained.
    """
    is_terminated = holds(F.col("status").isin(schema.CANCELLED, schema.EXPIRED))
    events_df = _select_activity(
        book.policies,
        F.greatest("data_inicio", "data_fim"),
        is_terminated,
        "cliente_id",
    )
    for child_events_df in (
        _select_activity(book.claims, F.col("data_ocorrencia"), holds(is_decided())),
        _select_activity(book.payments, F.col("data_vencimento"), F.lit(True)),
    ):
        events_df = events_df.unionByName(child_events_df, allowMissingColumns=True)
    aggregations = F.max("day").alias("day"), F.bool_and("closed").alias("closed")
    customer_activity_df = (
        events_df.groupBy("apolice_id")
        .agg(F.max("cliente_id").alias("cliente_id"), *aggregations)
        .groupBy("cliente_id")
        .agg(*aggregations)
    )
    last_activity = F.greatest("data_cadastro", "day")
    return (
        book.customers.join(customer_activity_df, "cliente_id", "left")
        .filter((last_activity < cutoff) & ~F.col("closed").eqNullSafe(False))
        .select("cliente_id", last_activity.alias("ultima_atividade"))
    )


def erase_dormant_customers(book: Book, output_dir: str, cutoff: date) -> DataFrame:
    """Write the book without dormant customers or their rows, and return the stored erasure log.

    All other rows are preserved, including duplicates and orphans, and the input is not modified.
    The log records ids and deleted row counts, but no names. Resuming an interrupted run writes
    only the missing tables.
    """
    book.revised(output_dir)
    run = ResumableRun(book, output_dir, f"erasure before {cutoff}")
    dormant_customers_df = staged(find_dormant_customers(book, cutoff))
    dormant_policies_df = staged(
        links.join_customers(
            book.policies.select("apolice_id", "cliente_id"), dormant_customers_df
        )
    )

    def get_erasure_keys(table: str) -> tuple[DataFrame, str]:
        is_policy_child = schema.PARENT_TABLES.get(table) == schema.POLICIES
        return (
            (dormant_policies_df, "apolice_id")
            if is_policy_child
            else (dormant_customers_df, "cliente_id")
        )

    def write_retained_rows(table: str) -> None:
        # Both sides are materialized, so Spark can split the skewed partition of a hot key.
        retained_df = book.table(table).join(*get_erasure_keys(table), "left_anti")
        run.table(
            f"{table}.parquet", lambda: retained_df.select(schema.SCHEMAS[table].names)
        )

    def build_log_entries(table: str) -> DataFrame:
        erasure_keys_df, join_key = get_erasure_keys(table)
        df = book.table(table).select(
            F.col(schema.key(table)).alias("registro_id"), join_key
        )
        return (
            salted_join(df, erasure_keys_df, join_key)
            .groupBy(
                F.lit(table).alias("tabela"),
                "registro_id",
                *dormant_customers_df.columns,
            )
            .agg(F.count("*").alias("linhas"))
        )

    run_concurrently(book.spark, schema.CORE_TABLES, write_retained_rows)
    log_df = run.table(
        ERASURE_LOG_TABLE,
        lambda: reduce(
            DataFrame.unionByName, map(build_log_entries, schema.CORE_TABLES)
        ),
    )
    run.finish()
    return log_df
