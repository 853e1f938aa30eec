"""Premium retention models: policy cancellation and instalment default."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.functions.arithmetic import zero_if_null
from coverbook.functions.predicates import is_defaulted
from coverbook.models.regression import fit_probability, log_amount, one_hot
from coverbook.operators.skew import salted_join
from coverbook.plans import links
from coverbook.plans.quality.labels import standard_label
from coverbook.sources.scratch import checkpoint, staged

# Pseudocounts that smooth the default rate, which is noisy for policies with a short history.
PRIOR_INSTALMENTS = 5
PRIOR_DEFAULTS = 0.5

# Instalments whose features match to this many decimals are grouped into one weighted training row.
FEATURE_DECIMALS = 2


def _valid_score() -> Column:
    score = F.col("score_risco")
    is_valid = score.between(schema.LOWEST_SCORE, schema.HIGHEST_SCORE)
    return F.when(is_valid, score).alias("score_risco")


def policy_cancellation_model(
    customers: DataFrame, policies: DataFrame, cutoff: date
) -> DataFrame:
    """Predict cancellation probability at issue for policies starting on or after ``cutoff``."""
    labelled_policies = policies.filter(
        F.col("status").isin(*schema.POLICY_STATUSES)
    ).select(
        "apolice_id",
        "cliente_id",
        "ramo",
        "premio_anual",
        "data_inicio",
        (F.col("status") == schema.CANCELLED).alias("cancelada"),
    )
    policyholders = customers.select(
        "cliente_id",
        standard_label("segmento", schema.SEGMENTS).alias("segment"),
        _valid_score(),
    )
    dataset = checkpoint(
        links.join_customers(labelled_policies, policyholders, "left").withColumn(
            "line", standard_label("ramo", schema.LINES)
        )
    )
    features = {
        **one_hot("line", schema.LINES),
        **one_hot("segment", schema.SEGMENTS),
        "score": F.col("score_risco"),
        "log_premium": log_amount("premio_anual"),
    }
    is_holdout = F.col("data_inicio") >= cutoff
    probability = fit_probability(
        dataset.filter(~is_holdout), features, F.col("cancelada")
    )
    return dataset.filter(is_holdout).select(
        "apolice_id", "ramo", "cancelada", probability.alias("probabilidade")
    )


def _build_due_date_history(payments: DataFrame) -> DataFrame:
    """Aggregate outcomes by policy and due date, and add features from earlier due dates.

    The window runs over days rather than instalments, so the date range bounds its partition size.
    """
    policy_window = Window.partitionBy("apolice_id").orderBy("data_vencimento")
    history_window = policy_window.rowsBetween(Window.unboundedPreceding, -1)
    billed = F.col("billed")
    history_features = {
        "last_defaulted": zero_if_null(
            F.lag(F.col("defaults") / billed).over(policy_window)
        ),
        "last_late": zero_if_null(F.lag(F.col("late") / billed).over(policy_window)),
        "default_rate": (
            zero_if_null(F.sum("defaults").over(history_window)) + PRIOR_DEFAULTS
        )
        / (zero_if_null(F.sum(billed).over(history_window)) + PRIOR_INSTALMENTS),
    }
    # Instalments with a null policy ID are unrelated, so they must not share a history.
    has_policy = F.isnotnull("apolice_id")
    daily_totals = links.totals_by_policy(
        payments,
        F.count("*").alias("billed"),
        F.count_if(is_defaulted()).alias("defaults"),
        F.count_if(F.col("status") == schema.LATE).alias("late"),
        by=["data_vencimento"],
    )
    return daily_totals.withColumns(
        {
            name: F.when(has_policy, F.round(feature, FEATURE_DECIMALS))
            for name, feature in history_features.items()
        }
    )


def instalment_default_model(
    customers: DataFrame, policies: DataFrame, payments: DataFrame, cutoff: date
) -> DataFrame:
    """Predict default probability for instalments due on or after ``cutoff``.

    Features are the customer's risk score and the policy's payment history. To avoid leakage, the
    history excludes instalments due on the same day or later.
    """
    due_date = F.col("data_vencimento")
    labelled_payments = payments.filter(F.col("status").isin(*schema.PAYMENT_STATUSES))
    valid_payments = labelled_payments.filter(due_date.isNotNull()).select(
        "pagamento_id", "apolice_id", due_date, "status"
    )
    risk_scores = links.join_customers(
        policies.select("apolice_id", "cliente_id"),
        customers.select("cliente_id", _valid_score()),
    )
    daily_features = staged(
        _build_due_date_history(valid_payments)
        .join(risk_scores, "apolice_id", "left")
        .drop("cliente_id", "late")
    )

    feature_names = ("score_risco", "last_defaulted", "last_late", "default_rate")
    training_data = checkpoint(
        daily_features.filter(due_date < cutoff)
        .groupBy(*feature_names)
        .agg(
            F.sum("defaults").alias("yes"),
            F.sum(F.col("billed") - F.col("defaults")).alias("no"),
        )
        .unpivot(list(feature_names), ["yes", "no"], "outcome", "instalments")
        .filter(F.col("instalments") > 0)
    )
    probability = fit_probability(
        training_data,
        {name: F.col(name) for name in feature_names},
        F.col("outcome") == "yes",
        F.col("instalments"),
    )

    join_key = F.struct("apolice_id", due_date).alias("policy_day")
    holdout_payments = valid_payments.filter(due_date >= cutoff).select(
        "pagamento_id", join_key, is_defaulted().alias("inadimplente")
    )
    predictions = daily_features.filter(due_date >= cutoff).select(
        join_key, probability.alias("probabilidade")
    )
    return salted_join(
        holdout_payments, predictions, "policy_day", once_per="pagamento_id"
    ).select("pagamento_id", "policy_day.apolice_id", "inadimplente", "probabilidade")
