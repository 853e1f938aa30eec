"""Monthly paid claim trends. Inputs are not deduplicated: every duplicate claim row is counted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import rounded_ratio
from coverbook.functions.predicates import is_paid


def loss_month() -> Column:
    """Truncate the loss date to the first day of the month, aliased as ``mes``."""
    return F.trunc("data_ocorrencia", "month").alias("mes")


def year_to_date(amount_column: str, *series_keys: str) -> Column:
    """Return the running total of monthly amounts, reset each calendar year."""
    return F.sum(amount_column).over(
        Window.partitionBy(*series_keys, F.year("mes")).orderBy("mes")
    )


def paid_claims_by_month(claims: DataFrame) -> DataFrame:
    """Aggregate the count and amount of paid claims per loss month (batch or streaming).

    Claims without a date are grouped under a null month. Claims with no matching policy are included.
    """
    return (
        claims.filter(is_paid())
        .groupBy(loss_month())
        .agg(
            F.count("*").alias("qtd_sinistros"),
            F.sum("valor_pago").alias("valor_total_pago"),
        )
    )


def monthly_claims_trend(claims: DataFrame) -> DataFrame:
    """Return monthly paid claims with a moving average, monthly change and year-to-date amount.

    Months without paid claims have no row and the windows are row-based, so if March is missing,
    April is compared with February. Only the year-to-date amount resets in January.
    """
    # The input has one row per month, so an unpartitioned window is small at any scale.
    month_window = Window.orderBy(F.asc_nulls_last("mes"))
    rolling_window = month_window.rowsBetween(-2, Window.currentRow)
    previous_count = F.lag("qtd_sinistros").over(month_window)
    trend_columns = {
        "media_movel_3m": rounded_ratio(
            F.sum("qtd_sinistros").over(rolling_window),
            F.count("*").over(rolling_window),
        ),
        "sinistros_mes_anterior": previous_count,
        "variacao_qtd": F.col("qtd_sinistros") - previous_count,
        "acumulado_ano": year_to_date("valor_total_pago"),
    }
    return (
        paid_claims_by_month(claims)
        .withColumns(trend_columns)
        .orderBy(F.asc_nulls_last("mes"))
    )


def monthly_claims_recent(claims: DataFrame, limit: int = 12) -> DataFrame:
    """Return the latest months of the trend, newest first. Metrics use the full history."""
    return (
        monthly_claims_trend(claims)
        .orderBy(F.desc_nulls_last("mes"))
        .limit(limit)
        .withColumn("mes", F.date_format("mes", "yyyy-MM"))
        .drop("acumulado_ano")
    )
