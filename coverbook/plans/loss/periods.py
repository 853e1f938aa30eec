"""Loss ratios that match claims to premium from the same period. Duplicate rows are counted once."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import percentage, ratio, total
from coverbook.functions.dates import days_between, month_number
from coverbook.functions.predicates import is_paid
from coverbook.plans import links
from coverbook.plans.billing.ledger import cash_entries, is_claim_entry
from coverbook.plans.policies.terms import DAYS_PER_YEAR, covered_spans


def collected_loss_ratio_monthly(
    policies: DataFrame, claims: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute monthly and trailing 12-month ratios of paid claims to paid instalments per line.

    Instalments are assigned to the month they were due, and claims to the month of the loss.
    """
    amount = F.col("valor")
    monthly_totals = (
        links.join_policies(
            cash_entries(claims, payments), links.deduplicate_policies(policies, "ramo")
        )
        .groupBy("ramo", F.trunc("dia", "month").alias("mes"))
        .agg(
            total(F.when(~is_claim_entry(), amount)).alias("premio_recebido"),
            total(F.when(is_claim_entry(), -amount)).alias("total_pago"),
        )
    )
    trailing_window = (
        Window.partitionBy("ramo").orderBy(month_number("mes")).rangeBetween(-11, 0)
    )
    return monthly_totals.withColumns(
        {
            "premio_12m": F.sum("premio_recebido").over(trailing_window),
            "pago_12m": F.sum("total_pago").over(trailing_window),
        }
    ).withColumns(
        {
            "sinistralidade_pct": percentage("total_pago", "premio_recebido"),
            "sinistralidade_12m_pct": percentage("pago_12m", "premio_12m"),
        }
    )


def earned_loss_ratio_by_year(
    policies: DataFrame, claims: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the loss ratio per line and calendar year, with premium earned daily pro rata.

    A policy earns 1/365 of its annual premium for each covered day before the reporting date.
    Only paid claims that occurred on one of those days are included.
    """
    start = F.col("data_inicio")
    end = F.col("data_fim")
    year = F.col("ano")
    year_start = F.make_date(year, F.lit(1), F.lit(1))
    days = days_between(
        F.greatest(start, year_start), F.least(end, F.add_months(year_start, 12))
    )
    exposure = (
        covered_spans(policies, as_of, "ramo", "premio_anual")
        .withColumn(
            "ano", F.explode(F.sequence(F.year(start), F.year(F.date_sub(end, 1))))
        )
        .select(
            "ramo",
            year,
            days.alias("days"),
            (days * F.col("premio_anual")).alias("earning"),
        )
    )

    paid_claims = claims.filter(is_paid()).select(
        "sinistro_id", "apolice_id", "data_ocorrencia", "valor_pago"
    )
    loss_date = F.col("data_ocorrencia")
    losses = (
        links.join_policies(paid_claims, covered_spans(policies, as_of, "ramo"))
        .filter((start <= loss_date) & (loss_date < end))
        .select("ramo", F.year(loss_date).alias("ano"), "sinistro_id", "valor_pago")
    )

    return (
        exposure.unionByName(losses, allowMissingColumns=True)
        .groupBy("ramo", year.cast("long").alias("ano"))
        .agg(
            F.sum("days").alias("dias_cobertos"),
            ratio(total("earning"), DAYS_PER_YEAR).alias("premio_ganho"),
            F.count("sinistro_id").alias("total_sinistros"),
            total("valor_pago").alias("total_pago"),
        )
        .withColumn("sinistralidade_pct", percentage("total_pago", "premio_ganho"))
    )
