"""Claims and payment defaults per customer.

Claims and instalments are pre-aggregated per policy before being joined to policies. This avoids
join fan-out and reduces even the largest group policy to one row. Input is not deduplicated: every
duplicate policy, claim or instalment is counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import rounded_percentage
from coverbook.functions.predicates import is_defaulted
from coverbook.plans.links import with_totals

CUSTOMER_COLUMNS = ("cliente_id", "nome", "estado", "segmento", "score_risco")


def _claims_by_policy(claims: DataFrame) -> DataFrame:
    return claims.groupBy("apolice_id").agg(
        F.count("sinistro_id").alias("qtd_sinistros"),
        F.sum("valor_pago").alias("total_sinistros_pagos"),
    )


def _defaults_by_policy(payments: DataFrame) -> DataFrame:
    return payments.groupBy("apolice_id").agg(
        F.count_if(is_defaulted()).alias("pgtos_inadimplentes"),
        F.count("*").alias("total_pagamentos"),
    )


def count_policy_copies(policies: DataFrame) -> DataFrame:
    """Return one row per policy and holder, with the number of source rows in ``copies``."""
    return policies.groupBy("apolice_id", "cliente_id").agg(
        F.count("*").alias("copies")
    )


def _aggregate_by_holder(
    policies: DataFrame, how: str, *policy_metrics: DataFrame
) -> DataFrame:
    """Sum per-policy metrics by holder, weighted by each policy's source row count."""
    joined = count_policy_copies(policies)
    for metrics in policy_metrics:
        joined = joined.join(metrics, "apolice_id", how)
    metric_names = [name for metrics in policy_metrics for name in metrics.columns[1:]]
    return joined.groupBy("cliente_id").agg(
        *(F.sum(F.col(name) * F.col("copies")).alias(name) for name in metric_names)
    )


def claims_by_customer(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the claim count and amount paid per holder, including denied and open claims."""
    return _aggregate_by_holder(policies, "inner", _claims_by_policy(claims))


def defaults_by_customer(policies: DataFrame, payments: DataFrame) -> DataFrame:
    """Count defaulted and total instalments per policy holder."""
    return _aggregate_by_holder(policies, "inner", _defaults_by_policy(payments))


def with_default_rate(customers: DataFrame) -> DataFrame:
    """Add the percentage of instalments defaulted on; null, not 0, for a customer never billed."""
    rate = rounded_percentage("pgtos_inadimplentes", "total_pagamentos")
    return customers.withColumn("taxa_inadimplencia_pct", rate)


def customer_risk_profile(
    customers: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return every customer's underwriting score with their claim and default metrics."""
    customer_totals = _aggregate_by_holder(
        policies, "left", _claims_by_policy(claims), _defaults_by_policy(payments)
    )
    return with_default_rate(
        with_totals(customers.select(*CUSTOMER_COLUMNS), customer_totals)
    )
