"""Multivariate anomaly scoring to flag claims for fraud review.

No fraud labels are needed: each feature is scored by its negative log frequency within the claim's
peer group. This is a conditional form of the histogram-based outlier score (HBOS) of Goldstein and
Dengel (2012). An additional component scores the features jointly. The components sum to the total
score and explain why a claim is anomalous.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.functions.arithmetic import zero_if_null
from coverbook.functions.dates import days_between
from coverbook.models.claims import loss_timing_flags, with_policy_terms
from coverbook.models.regression import log_amount
from coverbook.operators.skew import join_small_table
from coverbook.operators.width import Width
from coverbook.plans import links
from coverbook.plans.billing.ledger import claims_payment_standing
from coverbook.plans.quality.labels import standard_label
from coverbook.sources.scratch import checkpoint

# The ratio of claimed amount to sum insured is binned on a log scale, with no upper bound.
BINS_PER_LOG_UNIT = 4
NEW_CUSTOMER_DAYS = 180

_FEATURES = (
    "ramo",
    "causa",
    "amount",
    "timing",
    "last_status",
    "defaults",
    "new_customer",
)
_JOINT_FEATURES = ("causa", "large", "timing", "last_status", "new_customer")


def build_claim_context(
    customers: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per claim, with policy terms and policyholder data as of the loss date."""
    policies_with_signup = links.join_customers(
        policies, customers.select("cliente_id", "data_cadastro"), "left"
    )
    claim_details = claims.select(
        "sinistro_id", "apolice_id", "causa", "valor_reclamado", "data_ocorrencia"
    )
    payment_standing = claims_payment_standing(claims, payments).select(
        "sinistro_id",
        standard_label("status_pagamento", schema.PAYMENT_STATUSES).alias(
            "last_status"
        ),
        "pgtos_inadimplentes",
    )
    derived_columns = {
        "log_share": log_amount("valor_reclamado") - log_amount("importancia_segurada"),
        "new_customer": days_between("data_cadastro", "data_ocorrencia")
        < NEW_CUSTOMER_DAYS,
    }
    claims_with_terms = with_policy_terms(
        claim_details, policies_with_signup, "data_cadastro", width=Width.of(policies)
    )
    partitioned_claims = Width.of(claims).spread(
        claims_with_terms.withColumns(derived_columns), "sinistro_id"
    )
    return partitioned_claims.join(payment_standing, "sinistro_id")


def _extract_features(claim_context: DataFrame) -> DataFrame:
    """Extract low-cardinality features (standardized labels or log bins), null where unknown."""
    timing_labels = (F.when(flag, name) for name, flag in loss_timing_flags().items())
    in_term = F.when(F.col("data_ocorrencia") >= F.col("data_inicio"), "in_term")
    binned_features = {
        "amount": F.floor(F.col("log_share") * BINS_PER_LOG_UNIT),
        "timing": F.coalesce(*timing_labels, in_term),
        "defaults": F.floor(F.log2(F.col("pgtos_inadimplentes") + 1)),
    }
    return claim_context.withColumns(binned_features).select(
        "sinistro_id", "apolice_id", *_FEATURES
    )


def _feature_surprisal(
    feature: str, group_keys: list[str], or_higher: bool = False
) -> Column:
    """Return the negative log frequency of the feature value in its peer group, or 0 if null."""
    non_null_count = F.sum(F.when(F.isnotnull(feature), F.col("count")))
    group_window = Window.partitionBy(*group_keys)
    value_window = (
        group_window.orderBy(F.desc(feature))
        if or_higher
        else Window.partitionBy(*group_keys, feature)
    )
    surprisal = F.ln(
        F.try_divide(
            non_null_count.over(group_window), non_null_count.over(value_window)
        )
    )
    return zero_if_null(F.when(F.isnotnull(feature), surprisal))


def _joint_rarity_score() -> Column:
    """Return the log ratio of expected to observed joint feature frequency, floored at 0.

    Frequencies are per line of business, and the expected value assumes independent features.
    """

    def log_frequency(*features: str) -> Column:
        value_window = Window.partitionBy("ramo", *features)
        line_window = Window.partitionBy("ramo")
        return F.ln(
            F.sum("count").over(value_window) / F.sum("count").over(line_window)
        )

    return F.greatest(
        sum(map(log_frequency, _JOINT_FEATURES)) - log_frequency(*_JOINT_FEATURES),
        F.lit(0.0),
    )


def claim_anomaly_scores(
    customers: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each claim's anomaly score, percentile, six score components and top contributor.

    One component scores how high the amount is for the cause. The rest are computed per line of
    business: cause, timing within the policy term, payment standing on the loss date, whether the
    policyholder is a new customer, and the combination of all these features.
    """
    claim_features = checkpoint(
        _extract_features(build_claim_context(customers, policies, claims, payments))
    )
    components = {
        "raridade_valor": _feature_surprisal("amount", ["causa"], or_higher=True),
        "raridade_causa": _feature_surprisal("causa", ["ramo"]),
        "raridade_momento": _feature_surprisal("timing", ["ramo"]),
        "raridade_pagamento": _feature_surprisal("last_status", ["ramo"])
        + _feature_surprisal("defaults", ["ramo", "last_status"], or_higher=True),
        "raridade_cliente": _feature_surprisal(
            "new_customer", ["ramo"], or_higher=True
        ),
    }
    component_names = [*components, "raridade_combinacao"]
    component_structs = (
        F.struct(
            F.col(name).alias("size"),
            F.lit(name.removeprefix("raridade_")).alias("name"),
        )
        for name in component_names
    )
    score_window = Window.orderBy("score_anomalia")
    global_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    percentile = (
        100 * F.sum("count").over(score_window) / F.sum("count").over(global_window)
    )
    # Identical features give identical scores, so run the windows over distinct combinations.
    scores = (
        claim_features.groupBy(*_FEATURES)
        .count()
        .withColumns(components)
        .withColumn("large", F.exp(-F.col("raridade_valor")) < 0.5)
        .withColumn("raridade_combinacao", _joint_rarity_score())
        .withColumn("score_anomalia", sum(map(F.col, component_names)))
        .select(
            F.struct(*_FEATURES).alias("traits"),
            "score_anomalia",
            percentile.alias("percentil"),
            F.greatest(*component_structs)["name"].alias("motivo_principal"),
            *component_names,
        )
    )
    keyed_claims = claim_features.select(
        "sinistro_id", "apolice_id", F.struct(*_FEATURES).alias("traits")
    )
    return join_small_table(keyed_claims, scores, "traits").drop("traits")
