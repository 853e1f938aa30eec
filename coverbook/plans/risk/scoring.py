"""Risk score backtesting and composite risk metrics. Duplicate rows are counted once."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import zero_if_null, percentage, ratio, tile, total
from coverbook.functions.predicates import earns_premium, is_active, is_paid
from coverbook.operators import measures
from coverbook.operators.skew import join_small_table, aggregate_by
from coverbook.operators.sliced_window import SlicedWindow, descending_sort_keys
from coverbook.plans import links
from coverbook.plans.billing import lapse
from coverbook.plans.risk.profile import with_default_rate
from coverbook.sources.scratch import checkpoint

_COMPOSITE_MEASURES = ("score_risco", "qtd_sinistros", "taxa_inadimplencia_pct")


def customer_activity(
    customers: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each customer's risk score with their policy, claim and payment totals."""
    premium = F.col("premio_anual")
    per_policy = (
        links.deduplicate_policies(
            policies,
            "cliente_id",
            F.when(is_active(), premium).alias("premio_ativo"),
            F.when(earns_premium(), premium).alias("ltv"),
        )
        .join(links.claim_totals(claims), "apolice_id", "left")
        .join(links.payment_totals(payments), "apolice_id", "left")
    )
    amount_columns = per_policy.drop("apolice_id", "cliente_id").columns
    aggregates = F.count("*").alias("total_apolices"), *(
        F.sum(name).alias(name) for name in amount_columns
    )
    # The customer join runs in the same tasks as the aggregation, so size them from both tables.
    customer_ids = policies.select("cliente_id").union(customers.select("cliente_id"))
    per_customer = aggregate_by(
        per_policy, ["cliente_id"], *aggregates, like=customer_ids
    )
    return links.with_totals(
        customers.select("cliente_id", "score_risco"), per_customer
    )


def risk_score_backtest(
    customers: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute claim frequency, loss ratio and default rate per underwriting score.

    If the score is predictive, all three increase with it.
    """
    return (
        customer_activity(customers, policies, claims, payments)
        .groupBy("score_risco")
        .agg(
            F.count("*").alias("total_clientes"),
            F.sum("total_apolices").alias("total_apolices"),
            F.sum("qtd_sinistros").alias("qtd_sinistros"),
            ratio(F.sum("qtd_sinistros"), F.sum("total_apolices")).alias("frequencia"),
            percentage(F.sum("total_pago"), F.sum("premio_ativo")).alias(
                "sinistralidade_pct"
            ),
            percentage(F.sum("pgtos_inadimplentes"), F.sum("total_pagamentos")).alias(
                "taxa_inadimplencia_pct"
            ),
        )
    )


def _count_customers_below(profiles: DataFrame, measure: str) -> DataFrame:
    """For each value of a measure, count the customers with a lower value. Nulls sort first.

    Scores, claim counts and two-decimal percentages have low cardinality regardless of the number
    of customers, so the unpartitioned window runs over a small histogram.
    """
    count_below = F.sum("count").over(Window.orderBy(measure)) - F.col("count")
    return (
        profiles.groupBy(measure)
        .count()
        .select(F.struct(measure).alias("level"), count_below.alias(f"below_{measure}"))
    )


def customer_composite_risk(
    customers: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute each customer's composite risk score (0 to 100) and rank.

    The score is the mean of the customer's percentile ranks for underwriting score, claim count
    and default rate, so the three are weighted equally regardless of scale.
    """
    activity = with_default_rate(
        customer_activity(customers, policies, claims, payments)
    )
    profiles = checkpoint(activity.select("cliente_id", *_COMPOSITE_MEASURES))
    with_counts = profiles
    for measure in _COMPOSITE_MEASURES:
        keyed = with_counts.withColumn("level", F.struct(measure))
        with_counts = join_small_table(
            keyed, _count_customers_below(profiles, measure), "level"
        )
    points = sum(F.col(f"below_{measure}") for measure in _COMPOSITE_MEASURES)
    scored = checkpoint(with_counts.select(*profiles.columns, points.alias("points")))

    max_points = (F.col("group_size") - 1) * len(_COMPOSITE_MEASURES)
    ranked = SlicedWindow.over(scored, [], [-F.col("points"), "cliente_id"]).rank()
    return ranked.select(
        *profiles.columns,
        zero_if_null(percentage("points", max_points)).alias("score_composto"),
        F.col("rank").alias("rank_composto"),
    )


def _with_quartile(
    df: DataFrame, output_column: str, sort_keys: list[Column]
) -> DataFrame:
    ranked = SlicedWindow.over(checkpoint(df), [], [*sort_keys, "cliente_id"]).measure(
        position=measures.position(), size=measures.group_size()
    )
    return ranked.select(*df.columns, tile("position", "size").alias(output_column))


def risk_value_matrix(
    customers: DataFrame,
    policies: DataFrame,
    claims: DataFrame,
    payments: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Sum premium, paid claims and premium at risk of lapse by risk and value quartile.

    Quartile 1 is the highest risk or the highest value. Only customers with a lifetime value
    are included.
    """
    premium = F.col("premio_anual")
    is_at_risk = is_active() & (
        lapse.days_since_last_due(as_of) > lapse.MODERATE_AFTER_DAYS
    )
    amounts = {
        "ltv_total": F.when(earns_premium(), premium),
        "total_pago": F.col("total_pago"),
        "premio_em_risco": F.when(is_at_risk, premium),
    }
    customer_totals = (
        links.deduplicate_policies(policies, "cliente_id", "status", premium)
        .join(links.claim_totals(claims.filter(is_paid())), "apolice_id", "left")
        .join(lapse.payment_summary_by_policy(payments), "apolice_id", "left")
        .groupBy("cliente_id")
        .agg(
            F.bool_or(earns_premium()).alias("valued"),
            *(total(amount).alias(name) for name, amount in amounts.items()),
        )
        .filter("valued")
        .join(customers.select("cliente_id", "score_risco"), "cliente_id")
    )
    by_risk = _with_quartile(
        customer_totals, "quartil_risco", descending_sort_keys("score_risco")
    )
    return (
        _with_quartile(by_risk, "quartil_valor", descending_sort_keys("ltv_total"))
        .groupBy("quartil_risco", "quartil_valor")
        .agg(
            F.count("*").alias("total_clientes"),
            *(F.sum(name).alias(name) for name in amounts),
        )
    )
