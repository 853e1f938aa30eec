"""Active policies at risk of lapsing because they have not been billed recently.

Aging is measured from the latest due date of any status, so a defaulted or future instalment resets
it; ``plans.billing.arrears`` measures from the last paid instalment. Inputs are not deduplicated:
every duplicate policy or instalment row is counted.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.functions.dates import days_between, reporting_date
from coverbook.functions.predicates import is_active, is_defaulted
from coverbook.operators import measures
from coverbook.operators.skew import salted_join
from coverbook.operators.sliced_window import SlicedWindow
from coverbook.sources.scratch import checkpoint

# A policy falls in a risk band once it is more than this many days past its last due date.
MODERATE_AFTER_DAYS = 60
HIGH_AFTER_DAYS = 90
CRITICAL_AFTER_DAYS = 180

_POLICY_COLUMNS = ("apolice_id", "cliente_id", "ramo", "premio_anual")


def lapse_band(days: Column) -> Column:
    """Return the risk band for the number of days since the last due date."""
    return (
        F.when(days > CRITICAL_AFTER_DAYS, "Crítico")
        .when(days > HIGH_AFTER_DAYS, "Alto")
        .when(days > MODERATE_AFTER_DAYS, "Moderado")
        .otherwise("Normal")
    )


def days_since_last_due(as_of: date | None) -> Column:
    """Return the days from ``ultimo_pgto`` to the reporting date; negative if not yet due."""
    return days_between("ultimo_pgto", reporting_date(as_of))


def payment_summary_by_policy(payments: DataFrame) -> DataFrame:
    """Compute each policy's latest due date, instalment and default counts (batch or streaming)."""
    return payments.groupBy("apolice_id").agg(
        F.max("data_vencimento").alias("ultimo_pgto"),
        F.count("*").alias("total_pgtos"),
        F.count_if(is_defaulted()).alias("pgtos_inadimplentes"),
    )


def _payment_aging(payments: DataFrame, as_of: date | None) -> DataFrame:
    summary = payment_summary_by_policy(payments)
    return summary.withColumn("dias_sem_pagamento", days_since_last_due(as_of))


def active_policy_aging(
    policies: DataFrame, payments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return every active policy with its billing summary, which is null if it was never billed."""
    active_policies = policies.filter(is_active()).select(*_POLICY_COLUMNS, "status")
    return salted_join(
        active_policies, _payment_aging(payments, as_of), "apolice_id", "left"
    )


def _at_risk_policies(
    policies: DataFrame, payments: DataFrame, as_of: date | None
) -> DataFrame:
    days_since_due = F.col("dias_sem_pagamento")
    active_policies = policies.filter(is_active()).select(*_POLICY_COLUMNS)
    at_risk_aging = _payment_aging(payments, as_of).filter(
        days_since_due > MODERATE_AFTER_DAYS
    )
    return salted_join(active_policies, at_risk_aging, "apolice_id").select(
        *_POLICY_COLUMNS,
        "ultimo_pgto",
        days_since_due,
        "pgtos_inadimplentes",
        lapse_band(days_since_due).alias("risco_lapso"),
    )


def _days_unpaid_order() -> list[Column]:
    return [-F.col("dias_sem_pagamento"), F.col("apolice_id")]


def lapse_risk(
    policies: DataFrame, payments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return at-risk policies, longest unbilled first, with cumulative premium at risk per line.

    Policies that were never billed have no due date and are excluded.
    """
    # ``serial`` breaks ties so that duplicate policies add their premiums one row at a time. The
    # checkpoint keeps it stable. Duplicates are identical, so their order does not affect the result.
    at_risk = checkpoint(
        _at_risk_policies(policies, payments, as_of).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    sort_keys = [*_days_unpaid_order(), "serial"]
    running_totals = SlicedWindow.over(at_risk, ["ramo"], sort_keys).measure(
        receita_em_risco_acumulada=measures.running_sum("premio_anual")
    )
    return running_totals.orderBy(*sort_keys).select(
        *at_risk.columns[:-1], "receita_em_risco_acumulada"
    )


def lapse_risk_top(
    policies: DataFrame, payments: DataFrame, as_of: date | None = None, limit: int = 10
) -> DataFrame:
    """Return the longest-unbilled at-risk policies, omitting due date and cumulative premium."""
    return (
        _at_risk_policies(policies, payments, as_of)
        .orderBy(*_days_unpaid_order())
        .limit(limit)
        .withColumn("dias_sem_pagamento", F.col("dias_sem_pagamento").cast("int"))
        .drop("ultimo_pgto")
    )
