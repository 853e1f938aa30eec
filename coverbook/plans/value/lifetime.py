"""Lifetime value (LTV): the sum of annual premiums over a customer's active or expired policies.

Tenure, claims and discounting are ignored. Input is not deduplicated: a duplicate policy is
counted once in the policy count, but every copy adds to the premium total.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import (
    zero_if_null,
    rounded_percentage,
    rounded_ratio,
)
from coverbook.functions.predicates import earns_premium, known
from coverbook.operators import measures
from coverbook.operators.skew import join_small_table
from coverbook.operators.sliced_window import SlicedWindow, ascending
from coverbook.operators.top import take_top_n, is_small_limit
from coverbook.sources.scratch import checkpoint, staged

# Thresholds are 0.5 percentiles apart, each accurate to within 0.05 percentiles.
PERCENTILE_STEPS = 200
PERCENTILE_ACCURACY = 2_000


def premium_by_customer(policies: DataFrame) -> DataFrame:
    """Return the policy count, lifetime premium and first and last start dates per customer."""
    return (
        policies.filter(earns_premium())
        .groupBy("cliente_id")
        .agg(
            F.count_distinct("apolice_id").alias("total_apolices"),
            F.sum("premio_anual").alias("receita_total"),
            F.min("data_inicio").alias("primeira_apolice"),
            F.max("data_inicio").alias("ultima_apolice"),
        )
    )


def _customer_values(customers: DataFrame, policies: DataFrame) -> DataFrame:
    joined = customers.join(premium_by_customer(policies), "cliente_id")
    ltv = F.col("receita_total").alias("ltv_estimado")
    return joined.select("cliente_id", "segmento", "estado", "total_apolices", ltv)


def _ltv_ranking_order() -> list[Column]:
    # Segment is a tie-breaker for deliveries in which several customers share an id.
    return [F.desc_nulls_last("ltv_estimado"), F.asc("cliente_id"), F.asc("segmento")]


def _rank_all(ltv_df: DataFrame) -> DataFrame:
    sort_keys = [*ascending("ltv_estimado"), "cliente_id"]
    return SlicedWindow.over(ltv_df, ["segmento"], sort_keys).rank(
        segment_total=measures.group_sum("ltv_estimado"),
        segment_valued=measures.group_count(F.col("ltv_estimado").isNotNull()),
    )


def _rank_top_n(ltv_df: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of :func:`_rank_all` by LTV, without a full sort.

    Any LTV greater than a top-N value is also in the top N. It is therefore enough to count
    customers in one bucket per top-N value, one for nulls (which rank highest) and one for the rest.
    """
    ltv = F.col("ltv_estimado")
    ltv_df = ltv_df.withColumn("level", F.struct("segmento", ltv))
    top_customers = ltv_df.orderBy(*_ltv_ranking_order()).limit(limit)
    top_values = top_customers.select("level", F.lit(True).alias("leading")).distinct()
    histogram = (
        ltv_df.join(F.broadcast(top_values), "level", "left")
        .withColumn("level", F.when(F.col("leading") | ltv.isNull(), F.col("level")))
        .groupBy("segmento", "level")
        .agg(
            F.count("*").alias("size"),
            F.count(ltv).alias("valued"),
            F.sum(ltv).alias("sum"),
        )
    )
    segment_window = Window.partitionBy("segmento")
    rank_window = segment_window.orderBy(
        F.col("level").isNotNull(), F.asc_nulls_last("level.ltv_estimado")
    )
    ranks = histogram.select(
        "level",
        (F.sum("size").over(rank_window) - F.col("size") + 1).alias("rank"),
        F.sum("size").over(segment_window).alias("group_size"),
        F.sum("sum").over(segment_window).alias("segment_total"),
        F.sum("valued").over(segment_window).alias("segment_valued"),
    )
    return ranks.join(F.broadcast(top_customers), "level")


def customer_ltv(
    customers: DataFrame, policies: DataFrame, limit: int | None = 30
) -> DataFrame:
    """Return the top customers by LTV, compared with their segment's mean and distribution.

    The mean and percentile cover all customers with a qualifying policy, regardless of ``limit``.
    The deviation uses the unrounded mean. With ``limit=None``, all those customers are returned.
    """
    ltv_df = _customer_values(customers, policies)
    if is_small_limit(limit):
        ranked = _rank_top_n(checkpoint(ltv_df), limit)
    else:
        ranked = _rank_all(staged(ltv_df))
    scaled_deviation = F.col("ltv_estimado") * F.col("segment_valued") - F.col(
        "segment_total"
    )
    percentile = rounded_percentage(
        F.col("rank") - 1, F.col("group_size") - 1, places=1
    )
    return take_top_n(ranked, _ltv_ranking_order(), limit).select(
        *ltv_df.columns,
        rounded_ratio("ltv_estimado", "total_apolices").alias("ticket_medio"),
        rounded_ratio("segment_total", "segment_valued").alias("media_ltv_segmento"),
        rounded_ratio(scaled_deviation, "segment_valued").alias("desvio_da_media"),
        zero_if_null(percentile).alias("percentil_ltv_no_segmento"),
    )


def customer_ltv_top(
    customers: DataFrame, policies: DataFrame, limit: int = 10
) -> DataFrame:
    """Run :func:`customer_ltv` with a lower default limit and a shorter percentile column name."""
    return customer_ltv(customers, policies, limit).withColumnRenamed(
        "percentil_ltv_no_segmento", "percentil_ltv_segmento"
    )


def approx_ltv_percentile(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Estimate each customer's LTV percentile in their segment, within one point, without a sort.

    A mergeable sketch yields thresholds at evenly spaced quantiles for each segment. The percentile
    is the share of thresholds at or below the customer's LTV, so it is monotonic in LTV.
    """
    ltv_df = checkpoint(
        _customer_values(customers, policies)
        .select("cliente_id", "segmento", "ltv_estimado")
        .filter(known("ltv_estimado"))
    ).withColumns(
        {"segment": F.struct("segmento"), "value": F.col("ltv_estimado").cast("double")}
    )
    quantiles = [step / PERCENTILE_STEPS for step in range(1, PERCENTILE_STEPS + 1)]
    thresholds = ltv_df.groupBy("segment").agg(
        F.percentile_approx("value", quantiles, PERCENTILE_ACCURACY).alias("thresholds")
    )
    ranked = join_small_table(ltv_df, thresholds, "segment").withColumn(
        "reached", F.lit(0)
    )
    for bit in reversed(range(PERCENTILE_STEPS.bit_length())):
        next_index = F.col("reached") + 2**bit
        meets_threshold = F.try_element_at("thresholds", next_index) <= F.col("value")
        ranked = ranked.withColumn(
            "reached", F.when(meets_threshold, next_index).otherwise(F.col("reached"))
        )
    percentile = F.col("reached") * 100 / PERCENTILE_STEPS
    return ranked.select(
        "cliente_id", "segmento", "ltv_estimado", percentile.alias("percentil_aprox")
    )
