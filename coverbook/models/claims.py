"""Claim outcome models: denial probability and payout amount."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.functions.dates import days_between
from coverbook.functions.predicates import is_decided, is_denied, is_open, is_paid
from coverbook.models.regression import fit_mean, fit_probability, log_amount, one_hot
from coverbook.operators.width import Width
from coverbook.plans import links
from coverbook.plans.quality.labels import standard_label
from coverbook.sources.scratch import checkpoint

EARLY_LOSS_DAYS = 30


def loss_timing_flags() -> dict[str, Column]:
    """Return flags for suspicious loss dates: before, after or early in the policy term."""
    policy_age_days = days_between("data_inicio", "data_ocorrencia")
    return {
        "before_term": policy_age_days < 0,
        "after_term": F.col("data_ocorrencia") >= F.col("data_fim"),
        "early_in_term": policy_age_days.between(0, EARLY_LOSS_DAYS - 1),
    }


def with_policy_terms(
    claims: DataFrame,
    policies: DataFrame,
    *extra_columns: str,
    width: Width | None = None
) -> DataFrame:
    """Return one row per claim with policy line, sum insured and term, and standardized labels."""
    policy_terms = links.deduplicate_policies(
        policies,
        standard_label("ramo", schema.LINES).alias("ramo"),
        "importancia_segurada",
        "data_inicio",
        "data_fim",
        *extra_columns,
        width=width,
    )
    standardized_claims = claims.withColumn(
        "causa", standard_label("causa", schema.CAUSES)
    )
    return links.join_policies(standardized_claims, policy_terms, "left")


def _first_notice_features() -> dict[str, Column]:
    return {
        **one_hot("causa", schema.CAUSES),
        **one_hot("ramo", schema.LINES),
        "log_sum_insured": log_amount("importancia_segurada"),
    }


def claim_denial_model(
    policies: DataFrame, claims: DataFrame, cutoff: date
) -> DataFrame:
    """Predict claim denial probability.

    Scores all open claims, plus decided claims with a loss date on or after ``cutoff``.
    """
    eligible_claims = claims.filter(is_decided() | is_open()).select(
        "sinistro_id",
        "apolice_id",
        "causa",
        "valor_reclamado",
        "data_ocorrencia",
        F.when(is_decided(), is_denied()).alias("negado"),
    )
    dataset = checkpoint(with_policy_terms(eligible_claims, policies))
    features = {
        **_first_notice_features(),
        **loss_timing_flags(),
        "log_claimed": log_amount("valor_reclamado"),
    }
    label = F.col("negado")
    is_holdout = F.col("data_ocorrencia") >= cutoff
    probability = fit_probability(
        dataset.filter(label.isNotNull() & ~is_holdout), features, label
    )
    claims_to_score = dataset.filter(label.isNull() | is_holdout)
    return claims_to_score.select(
        "sinistro_id", label, probability.alias("probabilidade")
    )


def claim_payout_model(
    policies: DataFrame, claims: DataFrame, cutoff: date
) -> DataFrame:
    """Return predicted and actual payouts for paid claims with losses on or after ``cutoff``.

    Uses only features available at first notice of loss, before an amount is claimed. Payouts are
    long-tailed, so the model is fitted on a log scale and estimates a geometric mean.
    """
    paid_claims = claims.filter(is_paid() & (F.col("valor_pago") > 0)).select(
        "sinistro_id", "apolice_id", "causa", "data_ocorrencia", "valor_pago"
    )
    dataset = checkpoint(with_policy_terms(paid_claims, policies))
    is_holdout = F.col("data_ocorrencia") >= cutoff
    log_prediction = fit_mean(
        dataset.filter(~is_holdout), _first_notice_features(), log_amount("valor_pago")
    )
    return dataset.filter(is_holdout).select(
        "sinistro_id", "valor_pago", F.exp(log_prediction).alias("valor_previsto")
    )
