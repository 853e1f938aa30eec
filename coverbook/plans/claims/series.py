"""Claim time series by line and state. Duplicate rows are counted once.

All windows run over daily or monthly aggregates, so the date range bounds their partition size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import zero_if_null, total
from coverbook.functions.dates import month_number
from coverbook.functions.predicates import is_paid, known
from coverbook.plans import links
from coverbook.plans.claims.trend import loss_month, year_to_date

SPIKE_BASELINE_DAYS = 28
SPIKE_FACTOR = 4
SPIKE_MIN_CLAIMS = 5


def _select_dated_claims(claims: DataFrame, *columns: str) -> DataFrame:
    dated_claims = claims.filter(known("data_ocorrencia"))
    return dated_claims.select("sinistro_id", "apolice_id", "data_ocorrencia", *columns)


def claims_trend_by_line_state(
    customers: DataFrame, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Compute the monthly paid claims trend per line and state, with the year-over-year change.

    Unlike the overall trend, each series is zero-filled between its first and last month.
    """
    series_keys = ("ramo", "estado")
    policies_with_state = links.join_customers(
        policies.select("apolice_id", "cliente_id", "ramo"),
        customers.select("cliente_id", "estado"),
        "left",
    )
    monthly_totals = (
        links.join_policies(
            _select_dated_claims(claims.filter(is_paid()), "valor_pago"),
            policies_with_state,
        )
        .groupBy(*series_keys, loss_month())
        .agg(
            F.count("*").alias("qtd_sinistros"),
            F.sum("valor_pago").alias("valor_total_pago"),
        )
    )

    month_window = Window.partitionBy(*series_keys).orderBy("mes")
    gap_months = (
        month_number(F.lead("mes").over(month_window)) - month_number("mes") - 1
    )
    month_offset = F.col("ahead")
    claim_count = F.col("qtd_sinistros")
    gap_filled = (
        monthly_totals.withColumn("gap", zero_if_null(gap_months))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            *series_keys,
            F.add_months("mes", month_offset).alias("mes"),
            zero_if_null(F.when(month_offset == 0, claim_count)).alias("qtd_sinistros"),
            zero_if_null(F.when(month_offset == 0, F.col("valor_total_pago"))).alias(
                "valor_total_pago"
            ),
        )
    )
    return gap_filled.withColumns(
        {
            "media_movel_3m": F.avg(claim_count).over(
                month_window.rowsBetween(-2, Window.currentRow)
            ),
            "variacao_qtd": claim_count - F.lag(claim_count).over(month_window),
            "variacao_anual_qtd": claim_count
            - F.lag(claim_count, 12).over(month_window),
            "acumulado_ano": year_to_date("valor_total_pago", *series_keys),
        }
    )


def claim_spike_days(
    customers: DataFrame, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Compare daily claim counts per state with the prior 28-day average; ``pico`` flags spikes."""
    policies_with_state = links.join_customers(
        policies.select("apolice_id", "cliente_id"),
        customers.filter(known("estado")).select("cliente_id", "estado"),
    )
    daily_totals = (
        links.join_policies(
            _select_dated_claims(claims, "valor_reclamado"), policies_with_state
        )
        .groupBy("estado", "data_ocorrencia")
        .agg(
            F.count("*").alias("qtd_sinistros"),
            total("valor_reclamado").alias("total_reclamado"),
        )
    )
    day_window = Window.partitionBy("estado").orderBy(F.unix_date("data_ocorrencia"))
    claim_count = F.col("qtd_sinistros")
    baseline_count = zero_if_null(
        F.sum(claim_count).over(day_window.rangeBetween(-SPIKE_BASELINE_DAYS, -1))
    )
    is_spike = (claim_count >= SPIKE_MIN_CLAIMS) & (
        claim_count * SPIKE_BASELINE_DAYS > baseline_count * SPIKE_FACTOR
    )
    return daily_totals.withColumns(
        {"media_28d": baseline_count / SPIKE_BASELINE_DAYS, "pico": is_spike}
    )
