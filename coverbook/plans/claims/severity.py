"""Claim severity and settlement duration. Duplicate rows are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import percentage
from coverbook.functions.predicates import is_decided, is_denied, known
from coverbook.operators import measures
from coverbook.operators.sliced_window import SlicedWindow
from coverbook.plans import links
from coverbook.sources.scratch import checkpoint

AMOUNT_PERCENTILES = (50, 90, 99)
DURATION_PERCENTILES = (50, 90)

# Limits the rank error of each approximate quantile to 0.05 percentile points.
QUANTILE_ACCURACY = 2_000


def _nearest_rank_percentile(column: str, percentile: int) -> Column:
    """Return the lowest histogram value whose cumulative percentage reaches ``percentile``."""
    reaches_rank = (
        F.col(f"{column}_so_far") * 100 >= F.col(f"{column}_count") * percentile
    )
    return F.min(F.when(reaches_rank, F.col(column))).alias(f"{column}_p{percentile}")


def claim_severity_by_cause(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute the denial rate and exact payout and settlement-time percentiles per line and cause.

    Percentiles use the nearest-rank method, without interpolation. They are computed from running
    counts over a sliced histogram, because Spark's built-in exact percentile holds all of a group's
    values in one task's memory.
    """
    group_keys = ["ramo", "causa"]
    decided_claims = claims.filter(is_decided()).select(
        "sinistro_id", "apolice_id", "causa", "status", "valor_pago", "dias_resolucao"
    )
    # Emit each claim once per metric, so the two histograms' sizes add rather than multiply.
    is_payout_row = F.col("for_payout")
    histogram = checkpoint(
        links.join_policies(
            decided_claims, links.deduplicate_policies(policies, "ramo")
        )
        .withColumn("for_payout", F.explode(F.lit([True, False])))
        .groupBy(
            *group_keys,
            F.when(is_payout_row & ~is_denied(), F.col("valor_pago")).alias("pago"),
            F.when(~is_payout_row, F.col("dias_resolucao")).alias("dias"),
        )
        .agg(
            F.count("*").alias("values"),
            F.count_if(is_payout_row).alias("claims"),
            F.count_if(is_payout_row & is_denied()).alias("denied"),
        )
    )
    count_measures = {}
    for column in ("pago", "dias"):
        frequency = F.when(known(column), F.col("values"))
        count_measures[f"{column}_so_far"] = measures.running_sum(frequency)
        count_measures[f"{column}_count"] = measures.group_sum(frequency)
    return (
        SlicedWindow.over(histogram, group_keys, ["dias", "pago"])
        .measure(**count_measures)
        .groupBy(*group_keys)
        .agg(
            F.sum("claims").alias("qtd_decididos"),
            percentage(F.sum("denied"), F.sum("claims")).alias("taxa_negacao_pct"),
            *(
                _nearest_rank_percentile("pago", percentile)
                for percentile in AMOUNT_PERCENTILES
            ),
            *(
                _nearest_rank_percentile("dias", percentile)
                for percentile in DURATION_PERCENTILES
            ),
        )
    )


def approx_claim_quantiles(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute the approximate median claimed amount and large-loss thresholds per line and year."""
    valid_claims = claims.filter(known("valor_reclamado", "data_ocorrencia")).select(
        "sinistro_id", "apolice_id", "valor_reclamado", "data_ocorrencia"
    )
    probabilities = [percentile / 100 for percentile in AMOUNT_PERCENTILES]
    amount = F.col("valor_reclamado").cast("double")
    quantiles = F.percentile_approx(amount, probabilities, QUANTILE_ACCURACY)
    return (
        links.join_policies(valid_claims, links.deduplicate_policies(policies, "ramo"))
        .groupBy("ramo", F.year("data_ocorrencia").cast("long").alias("ano"))
        .agg(
            F.count("*").alias("qtd_sinistros"),
            *(
                quantiles[i].alias(f"reclamado_p{p}")
                for i, p in enumerate(AMOUNT_PERCENTILES)
            ),
        )
    )
