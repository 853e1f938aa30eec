"""Customer risk ranking, ordered by underwriting score and then by claim count.

Defaults are reported but do not affect the order. Tied customers share a rank. Ties at a quartile
boundary or row limit are broken by the lowest customer id.
"""

from operator import call

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.concurrency import run_concurrently
from coverbook.functions.arithmetic import tile
from coverbook.functions.predicates import is_defaulted
from coverbook.operators.skew import SmallTable, join_small_table
from coverbook.operators.sliced_window import SlicedWindow, descending_sort_keys
from coverbook.operators.top import take_top_n, is_small_limit
from coverbook.plans.links import with_totals
from coverbook.plans.risk import profile
from coverbook.sources.scratch import checkpoint, staged

_OUTPUT_COLUMNS = (*profile.CUSTOMER_COLUMNS, "qtd_sinistros", "total_sinistros_pagos")
_STATE_SCORE_KEYS = ("estado", "score_risco")


def risk_ranking_order() -> list[Column]:
    """Return the sort keys for the risk ranking. The last key is only a tie-breaker."""
    return [
        F.desc_nulls_last("score_risco"),
        F.desc("qtd_sinistros"),
        F.asc("cliente_id"),
    ]


def _rank_all(
    customers: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame
) -> DataFrame:
    # Stage the profiles as a table so sampling and slice summaries read only the sort key columns.
    profiles = staged(
        profile.customer_risk_profile(customers, policies, claims, payments)
    )
    sort_keys = [
        *descending_sort_keys("score_risco"),
        -F.col("qtd_sinistros"),
        "cliente_id",
    ]
    return SlicedWindow.over(profiles, [], sort_keys).rank()


def _rank_top_n(
    customers: DataFrame,
    policies: DataFrame,
    claims: DataFrame,
    payments: DataFrame,
    limit: int,
) -> DataFrame:
    """Return the top N rows of :func:`_rank_all` without sorting or fully profiling the rest.

    A rank depends only on the preceding rows, so it can be computed within the top N. Defaults do
    not affect the order, so instalments are filtered to those customers during the scan.
    """
    *risk_keys, tie_breaker = risk_ranking_order()
    rank_columns = {
        "rank": F.rank().over(Window.orderBy(*risk_keys)).cast("long"),
        "position": F.row_number()
        .over(Window.orderBy(*risk_keys, tie_breaker))
        .cast("long"),
        "group_size": customers.select(F.count("*")).scalar(),
    }
    claim_totals = profile.claims_by_customer(policies, claims)
    top_customers = checkpoint(
        with_totals(customers.select(*profile.CUSTOMER_COLUMNS), claim_totals)
        .orderBy(*risk_keys, tie_breaker)
        .limit(limit)
        .withColumns(rank_columns)
    )
    matched_policies = policies.join(
        F.broadcast(top_customers.select("cliente_id")), "cliente_id", "left_semi"
    )
    matched_payments = join_small_table(
        payments.select("apolice_id", "status"),
        profile.count_policy_copies(matched_policies),
        "apolice_id",
    )
    defaults = matched_payments.groupBy("cliente_id").agg(
        F.sum(F.when(is_defaulted(), F.col("copies"))).alias("pgtos_inadimplentes"),
        F.sum("copies").alias("total_pagamentos"),
    )
    return profile.with_default_rate(with_totals(top_customers, F.broadcast(defaults)))


def _rank_with_quartiles(tables: tuple[DataFrame, ...], limit: int | None) -> DataFrame:
    ranked = (
        _rank_top_n(*tables, limit) if is_small_limit(limit) else _rank_all(*tables)
    )
    return ranked.withColumn("quartil_risco", tile("position", "group_size"))


def _state_ranks(customers: DataFrame) -> DataFrame:
    """Compute ranks within each state by score only, using customer counts per state and score."""
    state_window = Window.partitionBy("estado").orderBy(
        F.desc_nulls_last("score_risco")
    )
    state_rank = F.sum("count").over(state_window) - F.col("count") + 1
    return (
        customers.groupBy(*_STATE_SCORE_KEYS)
        .count()
        .select(
            F.struct(*_STATE_SCORE_KEYS).alias("cell"),
            state_rank.alias("rank_risco_por_estado"),
        )
    )


def _rank_overall_and_by_state(
    tables: tuple[DataFrame, ...], limit: int | None
) -> DataFrame:
    """Compute overall and per-state ranks, concurrently when ranking the whole book."""
    state_ranks = _state_ranks(tables[0])

    def rank_overall() -> DataFrame:
        return _rank_with_quartiles(tables, limit).withColumn(
            "cell", F.struct(*_STATE_SCORE_KEYS)
        )

    if is_small_limit(limit):
        return state_ranks.join(F.broadcast(rank_overall()), "cell")
    jobs = rank_overall, lambda: SmallTable.of(state_ranks)
    ranked, state_rank_lookup = run_concurrently(
        state_ranks.sparkSession, jobs, call
    ).values()
    return state_rank_lookup.join_to(ranked, "cell")


def customer_risk_ranking(
    customers: DataFrame,
    policies: DataFrame,
    claims: DataFrame,
    payments: DataFrame,
    limit: int | None = 20,
) -> DataFrame:
    """Return the highest-risk customers with default rate, overall rank, state rank and quartile.

    Ranks and quartiles are computed over all customers; quartile 1 is the riskiest. Pass
    ``limit=None`` to return every customer.
    """
    ranked = _rank_overall_and_by_state((customers, policies, claims, payments), limit)
    return take_top_n(ranked, ["position"], limit).select(
        *_OUTPUT_COLUMNS,
        "taxa_inadimplencia_pct",
        F.col("rank").alias("rank_risco_geral"),
        "rank_risco_por_estado",
        "quartil_risco",
    )


def customer_risk_top(
    customers: DataFrame,
    policies: DataFrame,
    claims: DataFrame,
    payments: DataFrame,
    limit: int | None = 10,
) -> DataFrame:
    """Return a summary ranking with the default count instead of the rate, and no state rank."""
    ranked = _rank_with_quartiles((customers, policies, claims, payments), limit)
    return take_top_n(ranked, ["position"], limit).select(
        *_OUTPUT_COLUMNS,
        "pgtos_inadimplentes",
        F.col("rank").alias("rank_risco"),
        "quartil_risco",
    )
