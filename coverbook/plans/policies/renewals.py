"""Renewals inferred from policy dates. Duplicate rows are counted once, and status is ignored.

A renewal is a new policy with no reference to the old one. Its predecessor is inferred as the
customer's policy in the same line that ended most recently within the 30 days before its start.
Ties are broken by the lowest id.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import zero_if_null, percentage, total
from coverbook.functions.dates import days_between, reporting_date
from coverbook.functions.predicates import has_term, known
from coverbook.operators import measures
from coverbook.operators.graphs import resolve_roots
from coverbook.operators.sliced_window import SlicedWindow, descending_sort_keys

RENEWAL_GRACE_DAYS = 30

_RENEWAL_KEYS = ("cliente_id", "ramo")


def _build_term_timeline(policies: DataFrame) -> SlicedWindow:
    """Build a window over term start and end events, partitioned by customer and line."""
    day = F.when(F.col("starts"), F.col("data_inicio")).otherwise(F.col("data_fim"))
    events = (
        policies.filter(known(*_RENEWAL_KEYS) & has_term())
        .withColumn("starts", F.explode(F.lit([False, True])))
        .select(
            "apolice_id", *_RENEWAL_KEYS, "premio_anual", "starts", day.alias("day")
        )
    )
    # Within a day, end events sort before start events, and the end with the lowest id sorts last.
    sort_keys = ["day", "starts", *descending_sort_keys("apolice_id")]
    return SlicedWindow.over(events, _RENEWAL_KEYS, sort_keys, distinct=True)


def policy_renewal_chains(policies: DataFrame) -> DataFrame:
    """Trace each policy back to its original term through a renewal chain of any length."""
    is_start = F.col("starts")
    day = F.col("day")
    last_end = F.col("ended")
    predecessor = F.when(
        days_between(last_end["day"], day) <= RENEWAL_GRACE_DAYS, last_end["apolice_id"]
    )
    nodes = (
        _build_term_timeline(policies)
        .measure(
            ended=measures.last_non_null(F.when(~is_start, F.struct("apolice_id", day)))
        )
        .filter(is_start)
        .select(
            F.col("apolice_id").alias("node"),
            predecessor.alias("link"),
            predecessor.alias("apolice_anterior_id"),
            F.col("apolice_id").alias("apolice_origem_id"),
            F.lit(1).cast("long").alias("terms"),
            day.alias("inicio_origem"),
            zero_if_null("premio_anual")
            .cast("decimal(38,2)")
            .alias("premio_acumulado"),
        )
    )
    chains = resolve_roots(
        nodes,
        summed=["terms", "premio_acumulado"],
        inherited=["apolice_origem_id", "inicio_origem"],
    )
    return chains.select(
        F.col("node").alias("apolice_id"),
        "apolice_anterior_id",
        "apolice_origem_id",
        (F.col("terms") - 1).alias("renovacoes"),
        "inicio_origem",
        "premio_acumulado",
    )


def policy_retention_rates(policies: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute the share of expired terms that were renewed, per line and quarter of expiry.

    A new term renews at most one expired term. Terms still within their grace period on the
    reporting date are excluded.
    """
    is_start = F.col("starts")
    day = F.col("day")
    premium = F.col("premio_anual")
    is_retained = days_between(day, "next_start") <= RENEWAL_GRACE_DAYS
    return (
        _build_term_timeline(policies)
        .measure(next_start=measures.lead(F.when(is_start, day)))
        .filter(
            ~is_start & (days_between(day, reporting_date(as_of)) > RENEWAL_GRACE_DAYS)
        )
        .groupBy("ramo", F.trunc(day, "quarter").alias("trimestre"))
        .agg(
            F.count("*").alias("apolices_encerradas"),
            F.count_if(is_retained).alias("apolices_retidas"),
            total(premium).alias("premio_encerrado"),
            total(F.when(is_retained, premium)).alias("premio_retido"),
        )
        .withColumn(
            "retencao_pct", percentage("apolices_retidas", "apolices_encerradas")
        )
    )
