"""Merge change data capture (CDC) feeds into stored tables, in batches ordered by arrival time.

A run merges every change it receives, with no lower bound on arrival time. Batches get sequential
version numbers, and a change is applied only if it is newer than the stored row. The merge is
therefore idempotent: resuming after a failure, rerunning after the feed gains earlier or later
changes, and replaying the same feed all converge on the same table.
"""

import sys
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.functions.arithmetic import total
from coverbook.functions.predicates import is_paid
from coverbook.plans.claims.trend import loss_month, year_to_date
from coverbook.sources import files
from coverbook.sources.changing_table import INITIAL_VERSION, CdcTable
from coverbook.sources.keyed_table import KeyedTable
from coverbook.sources.scratch import staged_briefly

DEFAULT_BATCHES = 3

MONTHLY_TOTALS_TABLE = "sinistros_por_mes"


def _arrival_sort_key() -> Column:
    """Return the arrival time as a positive integer that is independent of the time zone."""
    min_timestamp = F.lit("0001-01-01").cast(schema.TIME)
    return F.timestamp_diff("MICROSECOND", min_timestamp, F.col("recebido_em")) + 1


def _merge_by_arrival(
    table: CdcTable,
    changes: DataFrame,
    batches: int,
    after_batch: Callable[[], None] = lambda: None,
) -> None:
    """Merge all changes in arrival order, in batches of similar size."""
    arrival = _arrival_sort_key()
    fractions = [batch_number / batches for batch_number in range(1, batches + 1)]
    quantiles, latest = changes.agg(
        F.percentile_approx(arrival, fractions), F.max(arrival)
    ).first()
    if latest is None:
        return
    # The last batch has no upper bound, so it includes rows that arrive during earlier batches.
    boundaries = sorted({quantile for quantile in quantiles[:-1] if quantile < latest})
    for lower, upper in pairwise([0, *boundaries, sys.maxsize]):
        batch_df = changes.filter((arrival > lower) & (arrival <= upper))
        with staged_briefly(
            changes.sparkSession, table.deciding(batch_df)
        ) as staged_df:
            table.merge(staged_df, table.version + 1)
        after_batch()


def merge_policy_changes(
    policies: DataFrame,
    changes: DataFrame,
    output_dir: str,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge the changes into the stored policy table and return its current rows."""
    table = CdcTable(policies.sparkSession, output_dir, schema.POLICIES)
    table.load(policies)
    _merge_by_arrival(table, changes, batches)
    return table.read()


def _compute_monthly_delta(table: CdcTable) -> DataFrame:
    """Compute the last batch's paid-total deltas. Only the initial load also counts as "before"."""
    sign = F.col("sign")
    sign_before = sign if table.version == INITIAL_VERSION else sign * 0
    return (
        table.last_difference()
        .filter(is_paid())
        .groupBy(loss_month())
        .agg(
            F.sum(sign_before).alias("qtd_antes"),
            F.sum(sign).alias("qtd_depois"),
            total(sign_before * F.col("valor_pago")).alias("valor_antes"),
            total(sign * F.col("valor_pago")).alias("valor_depois"),
        )
    )


def merge_claim_changes(
    claims: DataFrame,
    changes: DataFrame,
    output_dir: str,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge the changes into the stored claim table and restate the monthly paid totals.

    The totals of the affected months are updated incrementally after each batch. The result shows
    each month before and after the changes.
    """
    spark = claims.sparkSession
    table = CdcTable(spark, output_dir, schema.CLAIMS)
    monthly_totals = KeyedTable(
        spark, files.join(output_dir, MONTHLY_TOTALS_TABLE), ["mes"]
    )

    def update_monthly_totals() -> None:
        monthly_totals.add_to_summary(_compute_monthly_delta(table), table.version)

    table.load(claims)
    # This also recovers from a run that failed after updating the claims but before the totals.
    update_monthly_totals()
    _merge_by_arrival(table, changes, batches, update_monthly_totals)

    is_revised = (F.col("qtd_antes") != F.col("qtd_depois")) | (
        F.col("valor_antes") != F.col("valor_depois")
    )
    return (
        monthly_totals.read()
        .filter(F.col("qtd_antes") + F.col("qtd_depois") > 0)
        .withColumns(
            {"revisado": is_revised, "acumulado_ano": year_to_date("valor_depois")}
        )
    )
