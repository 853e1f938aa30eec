"""Claim development, reserves and settlement times. Duplicate rows are counted once."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.functions.arithmetic import zero_if_null, ratio
from coverbook.functions.dates import days_between, quarter_number, reporting_date
from coverbook.functions.predicates import holds, is_paid
from coverbook.plans import links


def claims_development_triangle(
    policies: DataFrame, claims: DataFrame, paid_until: date
) -> DataFrame:
    """Build the paid claims triangle by line, loss quarter and development quarter.

    ``fator`` is the chain-ladder factor: the growth in the line's cumulative paid amount in that
    development quarter. ``paid_until`` should be a quarter end, or the last diagonal is incomplete.
    """
    settlement_days = F.col("dias_resolucao")
    dev_quarter = F.col("desenvolvimento")
    settled_claims = claims.filter(
        is_paid()
        & settlement_days.between(0, days_between("data_ocorrencia", F.lit(paid_until)))
    ).select(
        "sinistro_id", "apolice_id", "data_ocorrencia", settlement_days, "valor_pago"
    )
    payment_date = F.date_add("data_ocorrencia", settlement_days.cast("int"))
    incremental_totals = (
        links.join_policies(
            settled_claims, links.deduplicate_policies(policies, "ramo")
        )
        .groupBy(
            "ramo",
            F.trunc("data_ocorrencia", "quarter").alias("trimestre"),
            (quarter_number(payment_date) - quarter_number("data_ocorrencia")).alias(
                "desenvolvimento"
            ),
        )
        .agg(F.sum("valor_pago").alias("valor_pago"))
    )

    max_dev_quarter = quarter_number(F.lit(paid_until)) - quarter_number("trimestre")
    paid_amount = F.col("valor_pago")
    cumulative_paid = F.col("valor_acumulado")
    loss_quarter_window = Window.partitionBy("ramo", "trimestre").orderBy(dev_quarter)
    dev_window = Window.partitionBy("ramo", dev_quarter)
    dev_factor = ratio(
        F.sum(cumulative_paid).over(dev_window),
        F.sum(cumulative_paid - paid_amount).over(dev_window),
    )
    return (
        incremental_totals.groupBy("ramo", "trimestre")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(dev_quarter, paid_amount))
            ).alias("cells")
        )
        .withColumn("desenvolvimento", F.explode(F.sequence(F.lit(0), max_dev_quarter)))
        .select(
            "ramo",
            "trimestre",
            dev_quarter.cast("long"),
            zero_if_null(F.try_element_at("cells", dev_quarter)).alias("valor_pago"),
        )
        .withColumn("valor_acumulado", F.sum(paid_amount).over(loss_quarter_window))
        .withColumn("fator", F.when(dev_quarter > 0, dev_factor))
    )


def claim_reserves(triangle: DataFrame) -> DataFrame:
    """Estimate the ultimate loss and reserve per loss quarter using the chain-ladder method.

    The cumulative paid amount is multiplied by the line's remaining development factors.
    A null factor is treated as 1, and the oldest quarter is assumed to be fully developed.
    """
    dev_quarter = F.col("desenvolvimento")
    cumulative_paid = F.col("valor_acumulado")
    line_window = Window.partitionBy("ramo")
    # The oldest loss quarter covers every development quarter, so it has each factor exactly once.
    dev_factor = F.when(
        F.col("trimestre") == F.min("trimestre").over(line_window), F.col("fator")
    )
    remaining_window = line_window.orderBy(dev_quarter.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    factor_to_ultimate = F.coalesce(
        F.product("factor").over(remaining_window), F.lit(1.0)
    )
    is_latest = dev_quarter == F.max(dev_quarter).over(
        Window.partitionBy("ramo", "trimestre")
    )
    return (
        triangle.withColumns({"factor": dev_factor, "latest": is_latest})
        .withColumn("fator_final", factor_to_ultimate)
        .filter("latest")
        .select(
            "ramo",
            "trimestre",
            dev_quarter,
            cumulative_paid,
            "fator_final",
            (cumulative_paid * F.col("fator_final")).alias("valor_final"),
            (cumulative_paid * (F.col("fator_final") - 1)).alias("reserva"),
        )
    )


def claim_settlement_curve(
    policies: DataFrame, claims: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Estimate the share of each line's claims awaiting a first decision, by days since the loss.

    Averaging only decided claims understates settlement time, because slow claims are still open.
    This uses the Kaplan-Meier estimator: open claims and claims decided after the reporting date
    are right-censored at that date.
    """
    age_days = days_between("data_ocorrencia", reporting_date(as_of))
    settlement_days = F.col("dias_resolucao")
    is_open = F.col("status") == schema.UNDER_REVIEW
    has_decision = holds(~is_open & (settlement_days <= age_days))
    observations = claims.filter(
        F.col("status").isin(*schema.CLAIM_STATUSES)
        & (age_days >= 0)
        & (is_open | (settlement_days >= 0))
    ).select(
        "sinistro_id",
        "apolice_id",
        has_decision.alias("decided"),
        F.when(has_decision, settlement_days).otherwise(age_days).alias("dias"),
    )
    line_window = Window.partitionBy("ramo")
    return (
        links.join_policies(observations, links.deduplicate_policies(policies, "ramo"))
        .groupBy("ramo", "dias")
        .agg(
            F.sum(F.count("*"))
            .over(line_window.orderBy(F.desc("dias")))
            .alias("em_espera"),
            F.count_if("decided").alias("decididos"),
        )
        .filter(F.col("decididos") > 0)
        .withColumn(
            "parcela_em_aberto",
            F.product(1 - ratio("decididos", "em_espera")).over(
                line_window.orderBy("dias")
            ),
        )
    )
