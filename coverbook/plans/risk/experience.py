"""Experience rating using Bühlmann-Straub credibility. Duplicate rows are counted once."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.functions.dates import days_between
from coverbook.functions.predicates import known
from coverbook.operators.skew import join_small_table
from coverbook.plans import links
from coverbook.plans.policies.terms import DAYS_PER_YEAR, covered_spans
from coverbook.sources.scratch import checkpoint

# Credibility is zero when a line's between-customer variance is below this threshold.
MIN_VARIANCE = 1e-9


def _exposure_and_claims(
    policies: DataFrame, claims: DataFrame, as_of: date | None
) -> DataFrame:
    """Aggregate exposure years and counts of claims on covered days per customer and line."""
    spans = covered_spans(
        policies.filter(known("cliente_id")), as_of, "cliente_id", "ramo"
    )
    start = F.col("data_inicio")
    end = F.col("data_fim")
    loss_date = F.col("data_ocorrencia")
    losses = links.join_policies(
        claims.select("sinistro_id", "apolice_id", loss_date), spans
    )
    covered_losses = losses.filter((start <= loss_date) & (loss_date < end)).select(
        "cliente_id", "ramo", "sinistro_id"
    )
    return (
        spans.select("cliente_id", "ramo", days_between(start, end).alias("days"))
        .unionByName(covered_losses, allowMissingColumns=True)
        .groupBy("cliente_id", "ramo")
        .agg(
            (F.sum("days") / DAYS_PER_YEAR).alias("exposicao"),
            F.count("sinistro_id").alias("qtd_sinistros"),
        )
    )


def customer_experience_rating(
    policies: DataFrame, claims: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Estimate annual claim frequency per customer and line, and its ratio to the mean (``fator``).

    The estimate is a weighted average of the customer's frequency and the line mean. The customer's
    weight, ``credibilidade``, increases with exposure and with the line's between-customer variance
    in excess of Poisson noise.
    """
    experience = checkpoint(_exposure_and_claims(policies, claims, as_of)).withColumn(
        "line", F.struct("ramo")
    )
    exposure = F.col("exposicao")
    claim_count = F.col("qtd_sinistros").cast("double")
    line_mean = F.sum(claim_count) / F.sum(exposure)
    customer_count = F.count("*")
    sum_of_squares = F.sum(claim_count * claim_count / exposure) - line_mean * F.sum(
        claim_count
    )
    between_variance = F.try_divide(
        sum_of_squares - (customer_count - 1) * line_mean,
        F.sum(exposure) - F.sum(exposure * exposure) / F.sum(exposure),
    )
    line_stats = experience.groupBy("line").agg(
        line_mean.alias("mean"),
        F.when(customer_count > 1, between_variance).alias("variance"),
    )

    mean, variance = F.col("mean"), F.col("variance")
    credibility = F.when(
        variance >= MIN_VARIANCE, exposure / (exposure + mean / variance)
    ).otherwise(0.0)
    expected_frequency = credibility * claim_count / exposure + (1 - credibility) * mean
    return join_small_table(experience, line_stats, "line").select(
        *experience.drop("line").columns,
        credibility.alias("credibilidade"),
        expected_frequency.alias("frequencia_esperada"),
        F.when(mean > 0, expected_frequency / mean).otherwise(1.0).alias("fator"),
    )
