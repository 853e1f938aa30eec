"""Backfill the lapse report's history table, partitioned by month-end date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.concurrency import run_concurrently
from coverbook.functions.arithmetic import total
from coverbook.functions.dates import days_between, month_ends
from coverbook.functions.predicates import is_active, known
from coverbook.plans import links
from coverbook.plans.billing.lapse import lapse_band
from coverbook.sources import files
from coverbook.sources.book import Book
from coverbook.sources.scratch import checkpoint

HISTORY_TABLE = "risco_lapso_historico"

# Number of reporting dates computed per scan of the instalments.
DATES_PER_SCAN = 12


def aggregate_lapse_bands(
    policies_df: DataFrame, payments_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Aggregate active policy count and premium by date, line of business and lapse band.

    Bands are based on the instalments due by each date. Duplicate rows count once. Policies are
    filtered on their current status, not their status on the reporting date.
    """
    due_date = F.col("data_vencimento")
    last_due_structs = (
        F.struct(
            F.lit(day).alias("data_base"),
            F.max(F.when(due_date <= day, due_date)).alias("last_due"),
        )
        for day in days
    )
    band = lapse_band(days_between("last_due", "data_base"))
    active_df = links.deduplicate_policies(
        policies_df.filter(is_active()), "ramo", "premio_anual"
    )
    return (
        payments_df.filter(due_date <= max(days))
        .groupBy("apolice_id")
        .agg(F.array(*last_due_structs).alias("last_dues"))
        .join(active_df, "apolice_id")
        .select("ramo", "premio_anual", F.inline("last_dues"))
        .filter(known("last_due"))
        .groupBy("data_base", "ramo", band.alias("risco_lapso"))
        .agg(
            F.count("*").alias("total_apolices"),
            total("premio_anual").alias("total_premios"),
        )
    )


def _partition_name(day: date) -> str:
    return f"data_base={day.isoformat()}"


def _write_date_partitions(book: Book, history_path: str, days: Sequence[date]) -> None:
    """Write each partition separately so that a date with no rows still overwrites stale data."""
    bands_df = checkpoint(aggregate_lapse_bands(book.policies, book.payments, days))

    def write_partition(day: date) -> None:
        partition_df = bands_df.filter(F.col("data_base") == day).drop("data_base")
        files.write_table(partition_df, history_path, _partition_name(day))

    run_concurrently(book.spark, days, write_partition)


def backfill_lapse_history(
    book: Book, output_dir: str, first: date, last: date, rerun: bool = False
) -> DataFrame:
    """Backfill month-end partitions from ``first`` to ``last`` and return their stored rows.

    Completed partitions are skipped, so an interrupted run can be resumed. Set ``rerun`` to
    overwrite them. Partitions outside the range are never modified.
    """
    days = month_ends(first, last)
    history_path = files.join(output_dir, HISTORY_TABLE)
    if not days:
        raise ValueError(f"No month ends between {first} and {last}.")
    partition_paths = {
        day: files.join(history_path, _partition_name(day)) for day in days
    }
    pending_days = [
        day
        for day in days
        if rerun or not files.is_complete(book.spark, partition_paths[day])
    ]
    for start in range(0, len(pending_days), DATES_PER_SCAN):
        _write_date_partitions(
            book, history_path, pending_days[start : start + DATES_PER_SCAN]
        )
    history_df = book.spark.read.option("basePath", history_path).parquet(
        *partition_paths.values()
    )
    return history_df.select("data_base", *history_df.drop("data_base").columns)
