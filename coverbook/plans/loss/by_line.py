"""Loss ratio by line of business.

Inputs are not deduplicated: a duplicated policy counts as one policy, but its premium and claims
are added once per row. ``plans.quality`` measures how much this inflates the totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import zero_if_null, percentage, rounded_percentage
from coverbook.functions.predicates import is_active, is_paid

HEALTHY_LOSS_RATIO_PCT = 60


def with_loss_ratio_health(totals: DataFrame) -> DataFrame:
    """Add the unrounded loss ratio and a health flag; both are null when there is no premium."""
    paid_amount = F.col("total_pago")
    premium = F.col("total_premios")
    # Compare as decimals so floating-point error cannot put exactly 60% below the threshold.
    margin = premium * HEALTHY_LOSS_RATIO_PCT - paid_amount * 100
    is_healthy = F.when(premium > 0, margin > 0).when(premium < 0, margin < 0)
    return totals.withColumns(
        {"sinistralidade_pct": percentage(paid_amount, premium), "saudavel": is_healthy}
    )


def _aggregate_by_policy_and_line(policies: DataFrame) -> DataFrame:
    """Aggregate to one row per policy and line, so duplicates scale amounts without join fan-out."""
    return policies.groupBy("apolice_id", "ramo").agg(
        F.count("*").alias("copies"),
        F.bool_or(is_active()).alias("active"),
        F.sum(F.when(is_active(), F.col("premio_anual"))).alias("active_premium"),
    )


def _paid_by_policy(claims: DataFrame) -> DataFrame:
    return (
        claims.filter(is_paid())
        .groupBy("apolice_id")
        .agg(F.count("sinistro_id").alias("claims"), F.sum("valor_pago").alias("paid"))
    )


def _premium_totals() -> list[Column]:
    return [
        F.count_if("active").alias("total_apolices"),
        F.sum("active_premium").alias("total_premios"),
    ]


def _claim_totals() -> list[Column]:
    return [
        F.sum(F.col("claims") * F.col("copies")).alias("total_sinistros"),
        F.sum(F.col("paid") * F.col("copies")).alias("total_pago"),
    ]


def active_premium_by_line(policies: DataFrame) -> DataFrame:
    """Return the number of active policies and their total annual premium per line."""
    return (
        _aggregate_by_policy_and_line(policies.filter(is_active()))
        .groupBy("ramo")
        .agg(*_premium_totals())
    )


def paid_claims_by_line(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the paid claim count and amount per line, excluding claims with no matching policy."""
    policy_totals = _aggregate_by_policy_and_line(policies).join(
        _paid_by_policy(claims), "apolice_id"
    )
    return policy_totals.groupBy("ramo").agg(*_claim_totals())


def loss_ratio_by_line(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute paid claims as a percentage of active premium per line, highest ratio first.

    Premium is the contractual annual premium of active policies, not the amount collected. Claims
    cover all years and policies of any status, so the ratio can exceed 100%. Lines without active
    policies are excluded, and claim totals are zero for policies with a null line.
    """
    line_totals = (
        _aggregate_by_policy_and_line(policies)
        .join(_paid_by_policy(claims), "apolice_id", "left")
        .groupBy("ramo")
        .agg(*_premium_totals(), *_claim_totals())
        .filter(F.col("total_apolices") > 0)
    )
    has_line = F.col("ramo").isNotNull()
    claim_totals = {
        name: zero_if_null(F.when(has_line, F.col(name)))
        for name in ("total_sinistros", "total_pago")
    }
    return (
        line_totals.withColumns(claim_totals)
        .withColumn(
            "sinistralidade_pct", rounded_percentage("total_pago", "total_premios")
        )
        .orderBy(F.desc_nulls_last("sinistralidade_pct"), F.asc_nulls_last("ramo"))
    )
