"""Claims and instalments merged into one timeline per policy. Duplicate rows are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import zero_if_null
from coverbook.functions.predicates import is_defaulted, is_paid, known
from coverbook.operators import measures
from coverbook.operators.sliced_window import SlicedWindow

# Within a day, instalments sort before claims, with ties broken by id.
_TIMELINE_ORDER = ("dia", "is_claim", "origem_id")


def is_claim_entry() -> Column:
    """Return whether a timeline row is a claim rather than an instalment."""
    return F.col("is_claim")


def _build_timeline(claims: DataFrame, payments: DataFrame) -> DataFrame:
    claims = claims.withColumnsRenamed(
        {"sinistro_id": "origem_id", "data_ocorrencia": "dia"}
    )
    payments = payments.withColumnsRenamed(
        {"pagamento_id": "origem_id", "data_vencimento": "dia"}
    )
    return payments.withColumn("is_claim", F.lit(False)).unionByName(
        claims.withColumn("is_claim", F.lit(True)), allowMissingColumns=True
    )


def cash_entries(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Return dated cash flows per policy: paid instalments and negated paid claim amounts."""
    return _build_timeline(
        claims.filter(is_paid()).select(
            "sinistro_id",
            "apolice_id",
            "data_ocorrencia",
            (-F.col("valor_pago")).alias("valor"),
        ),
        payments.filter(is_paid()).select(
            "pagamento_id", "apolice_id", "data_vencimento", "valor"
        ),
    ).filter(known("apolice_id", "dia"))


def policy_ledger(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each policy's entries with a running balance of premium collected less claims paid."""
    entries = cash_entries(claims, payments).filter(known("valor"))
    entry_type = F.when(is_claim_entry(), "sinistro").otherwise("premio")
    return (
        SlicedWindow.over(entries, ["apolice_id"], _TIMELINE_ORDER, distinct=True)
        .measure(saldo=measures.running_sum("valor"))
        .select(
            entry_type.alias("tipo"), "origem_id", "apolice_id", "dia", "valor", "saldo"
        )
    )


def claims_payment_standing(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each claim with its policy's latest instalment and defaults as of the loss date.

    This as-of join uses a window over the merged timeline to avoid a many-to-many join between a
    policy's claims and instalments. A claim with a null date sorts first and matches no instalment.
    """
    timeline = _build_timeline(
        claims.select("sinistro_id", "apolice_id", "data_ocorrencia"),
        payments.filter(known("apolice_id", "data_vencimento")).select(
            "pagamento_id",
            "apolice_id",
            "data_vencimento",
            "status",
            F.when(is_defaulted(), F.col("valor")).alias("unpaid"),
        ),
    )
    instalment = F.when(~is_claim_entry(), F.struct("origem_id", "dia", "status"))
    return (
        SlicedWindow.over(timeline, ["apolice_id"], _TIMELINE_ORDER, distinct=True)
        .measure(
            latest=measures.last_non_null(instalment),
            pgtos_inadimplentes=measures.running_count(is_defaulted()),
            valor_inadimplente=measures.running_sum("unpaid"),
        )
        .filter(is_claim_entry())
        .select(
            F.col("origem_id").alias("sinistro_id"),
            "apolice_id",
            F.col("dia").alias("data_ocorrencia"),
            F.col("latest.origem_id").alias("pagamento_id"),
            F.col("latest.dia").alias("data_vencimento"),
            F.col("latest.status").alias("status_pagamento"),
            "pgtos_inadimplentes",
            zero_if_null("valor_inadimplente").alias("valor_inadimplente"),
        )
    )
