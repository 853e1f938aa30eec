"""Audit sampling and detection of refiled claims. Duplicate rows are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import integer_divide, ratio
from coverbook.functions.dates import days_between
from coverbook.functions.draws import DEFAULT_SEED
from coverbook.functions.predicates import holds, is_paid, known
from coverbook.operators import measures
from coverbook.operators.sliced_window import SlicedWindow
from coverbook.plans import links
from coverbook.sources.scratch import checkpoint


def claims_audit_sample(
    policies: DataFrame, claims: DataFrame, one_in: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample 1 in ``one_in`` claims per line and status, rounding up to cover every stratum.

    Claims are selected in order of the SHA-256 digest of ``<seed>:<claim id>``, so an auditor can
    reproduce the sample with any tool. ``peso`` is the sampling weight: the number of claims that
    each sampled claim represents.
    """
    hashed_claims = checkpoint(
        links.join_policies(
            claims.select("sinistro_id", "apolice_id", "status", "valor_reclamado"),
            links.deduplicate_policies(policies, "ramo"),
            "left",
        ).select(
            "sinistro_id",
            "ramo",
            "status",
            "valor_reclamado",
            F.unhex(F.sha2(F.concat(F.lit(f"{seed}:"), "sinistro_id"), 256)).alias(
                "lot"
            ),
        )
    )
    sample_size = integer_divide(F.col("tamanho_estrato") + (one_in - 1), one_in)
    return (
        SlicedWindow.over(hashed_claims, ["ramo", "status"], ["lot"])
        .measure(position=measures.position(), tamanho_estrato=measures.group_size())
        .filter(F.col("position") <= sample_size)
        .select(*hashed_claims.drop("lot").columns, "tamanho_estrato")
        .withColumn("peso", ratio("tamanho_estrato", sample_size))
    )


def find_refiled_claims(claims: DataFrame, within_days: int = 7) -> DataFrame:
    """Find claims matching an earlier claim's policy, cause and amount within ``within_days``.

    Each claim is paired only with its immediate predecessor, so the number of pairs grows linearly.
    """
    match_keys = ["apolice_id", "causa", "valor_reclamado"]
    sort_keys = ["data_ocorrencia", "sinistro_id"]
    valid_claims = claims.filter(known(*match_keys, *sort_keys)).select(
        *match_keys, *sort_keys, holds(is_paid()).alias("paid")
    )
    previous_claim = F.col("earlier")
    return (
        SlicedWindow.over(valid_claims, match_keys, sort_keys, distinct=True)
        .measure(earlier=measures.lag(F.struct(*sort_keys, "paid")))
        .select(
            "sinistro_id",
            "apolice_id",
            "valor_reclamado",
            previous_claim["sinistro_id"].alias("sinistro_anterior_id"),
            days_between(previous_claim["data_ocorrencia"], "data_ocorrencia").alias(
                "dias_entre"
            ),
            (previous_claim["paid"] & F.col("paid")).alias("ambos_pagos"),
        )
        .filter(F.col("dias_entre") <= within_days)
    )
