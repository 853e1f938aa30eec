"""Paying customer metrics over time. Duplicate rows are counted once."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import ratio, total
from coverbook.functions.dates import month_number, quarter_number, reporting_date
from coverbook.functions.predicates import is_paid, known
from coverbook.operators.skew import salted_join
from coverbook.operators.width import Width
from coverbook.plans import links

# 2^14 registers give a standard error of about 0.8%.
SKETCH_BITS = 14


def customer_cohort_value(
    customers: DataFrame,
    policies: DataFrame,
    payments: DataFrame,
    until: date | None = None,
) -> DataFrame:
    """Aggregate paying customers and collected premium by sign-up cohort and age in quarters.

    ``ltv_acumulado`` is the cumulative premium divided by the cohort size, including non-payers.
    """
    cohort_keys = ("segmento", "coorte")
    members = customers.filter(known("data_cadastro")).select(
        "cliente_id", "segmento", F.trunc("data_cadastro", "quarter").alias("coorte")
    )
    paid = payments.filter(
        is_paid() & (F.col("data_vencimento") <= reporting_date(until))
    )
    quarter = F.trunc("data_vencimento", "quarter").alias("quarter")
    cohort_age = quarter_number("quarter") - quarter_number("coorte")
    by_policy = (
        links.totals_by_policy(
            paid.select(
                "pagamento_id", "apolice_id", "data_vencimento", "valor", quarter
            ),
            F.sum("valor").alias("valor"),
            by=["quarter"],
        )
        .join(
            links.join_customers(policies.select("apolice_id", "cliente_id"), members),
            "apolice_id",
        )
        .withColumn("idade", cohort_age.cast("long"))
        .filter(F.col("quarter") >= F.col("coorte"))
    )
    by_age = (
        Width.of(paid)
        .spread(by_policy, "cliente_id", "idade")
        .groupBy(*cohort_keys, "idade")
        .agg(
            F.count_distinct("cliente_id").alias("clientes_pagantes"),
            total("valor")
            .cast(by_policy.schema["valor"].dataType)
            .alias("premio_recebido"),
        )
    )
    cohort_sizes = members.groupBy(F.struct(*cohort_keys).alias("cohort")).count()
    running_total = F.sum("premio_recebido").over(
        Window.partitionBy(*cohort_keys).orderBy("idade")
    )
    return by_age.join(cohort_sizes, F.struct(*cohort_keys) == F.col("cohort")).select(
        *cohort_keys,
        "idade",
        F.col("count").alias("clientes_coorte"),
        "clientes_pagantes",
        "premio_recebido",
        ratio(running_total, "count").alias("ltv_acumulado"),
    )


def approx_paying_customers(policies: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct paying customers per line of business.

    One HyperLogLog sketch is built per month, and the trailing count is the union of twelve.
    """
    paid = payments.filter(is_paid() & known("apolice_id", "data_vencimento")).select(
        "apolice_id", F.trunc("data_vencimento", "month").alias("mes")
    )
    unique_policies = links.deduplicate_policies(
        policies.filter(known("cliente_id")), "ramo", "cliente_id"
    )
    trailing_year = (
        Window.partitionBy("ramo").orderBy(month_number("mes")).rangeBetween(-11, 0)
    )
    year_sketch = F.hll_union_agg("sketch").over(trailing_year)
    return (
        salted_join(paid, unique_policies, "apolice_id")
        .groupBy("ramo", "mes")
        .agg(F.hll_sketch_agg("cliente_id", SKETCH_BITS).alias("sketch"))
        .select(
            "ramo",
            "mes",
            F.hll_sketch_estimate("sketch").alias("clientes_mes"),
            F.hll_sketch_estimate(year_sketch).alias("clientes_12m"),
        )
    )
