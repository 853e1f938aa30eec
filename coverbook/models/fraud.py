"""Fraud model and backtest based on investigation outcomes. Duplicate rows are counted once."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.functions.arithmetic import percentage, ratio
from coverbook.functions.predicates import holds
from coverbook.models.claims import loss_timing_flags
from coverbook.models.regression import fit_probability, log_amount, one_hot
from coverbook.operators.skew import aggregate_by
from coverbook.operators.width import Width
from coverbook.sources.scratch import checkpoint

ROUND_AMOUNT = 100


def _with_investigation_flags(
    claims: DataFrame, inquiries: DataFrame, width: Width | None = None
) -> DataFrame:
    """Flag claims that were investigated (``investigado``) or had fraud confirmed (``fraude``).

    Pass ``width`` if the claims are not already partitioned by claim ID.
    """
    outcomes = inquiries.select(
        "sinistro_id", (F.col("resultado") == schema.FRAUD).alias("fraud")
    )
    fraud_counts = aggregate_by(
        outcomes, ["sinistro_id"], F.count_if("fraud").alias("confirmed")
    )
    fraud_flags = fraud_counts.select(
        "sinistro_id", (F.col("confirmed") > 0).alias("fraude")
    )
    partitioned_flags = (
        width.spread(fraud_flags, "sinistro_id") if width else fraud_flags
    )
    return claims.join(partitioned_flags, "sinistro_id", "left").withColumns(
        {"investigado": F.isnotnull("fraude"), "fraude": holds(F.col("fraude"))}
    )


def anomaly_score_backtest(scores: DataFrame, inquiries: DataFrame) -> DataFrame:
    """Summarize confirmed fraud by anomaly score decile, where decile 1 is the most anomalous.

    ``ganho`` is the lift over the overall fraud rate, and ``fraudes_acumuladas_pct`` is the
    cumulative percentage of frauds captured through that decile. Tied claims share a decile.
    ``scores`` is counted up front, so it should come from a scan or a checkpoint.
    """
    decile = (F.floor((100 - F.col("percentil")) / 10) + 1).alias("decil")
    cumulative_window = Window.orderBy("decil")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_frauds = F.sum("fraudes").over(global_window)
    overall_rate = ratio(total_frauds, F.sum("qtd_sinistros").over(global_window))
    return (
        _with_investigation_flags(scores, inquiries, Width.of(scores, inquiries))
        .groupBy(decile)
        .agg(
            F.count("*").alias("qtd_sinistros"),
            F.count_if("investigado").alias("investigados"),
            F.count_if("fraude").alias("fraudes"),
        )
        .withColumns(
            {
                "taxa_fraude_pct": percentage("fraudes", "qtd_sinistros"),
                "ganho": ratio(ratio("fraudes", "qtd_sinistros"), overall_rate),
                "fraudes_acumuladas_pct": percentage(
                    F.sum("fraudes").over(cumulative_window), total_frauds
                ),
            }
        )
    )


def claim_fraud_model(
    claim_context: DataFrame, inquiries: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the probability of confirmed fraud for losses on or after ``cutoff``.

    Trains on earlier losses, using only features available when a claim is filed. Uninvestigated
    claims are labelled as non-fraud, so the model predicts detected fraud rather than all fraud.
    """
    dataset = checkpoint(_with_investigation_flags(claim_context, inquiries))
    features = {
        **one_hot("causa", schema.CAUSES),
        **one_hot("ramo", schema.LINES),
        **one_hot("last_status", schema.PAYMENT_STATUSES),
        **loss_timing_flags(),
        "log_claimed": log_amount("valor_reclamado"),
        "log_share_insured": F.col("log_share"),
        "round_amount": F.col("valor_reclamado") % ROUND_AMOUNT == 0,
        "log_defaults": F.log1p("pgtos_inadimplentes"),
        "is_new_customer": F.col("new_customer"),
    }
    is_holdout = F.col("data_ocorrencia") >= cutoff
    probability = fit_probability(
        dataset.filter(~is_holdout), features, F.col("fraude")
    )
    return dataset.filter(is_holdout).select(
        "sinistro_id", "investigado", "fraude", probability.alias("probabilidade")
    )
