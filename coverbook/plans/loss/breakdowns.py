"""Loss breakdowns by line, state, segment and customer. Duplicate rows are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import percentage, total
from coverbook.functions.predicates import is_active, is_paid, known
from coverbook.operators import measures
from coverbook.operators.sliced_window import SlicedWindow
from coverbook.plans import links
from coverbook.plans.loss.by_line import with_loss_ratio_health
from coverbook.sources.scratch import checkpoint

CORE_SHARE_PCT = 80


def loss_ratio_cube(
    customers: DataFrame, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Compute the loss ratio by line, state and segment, with all subtotals.

    ``nivel`` is the grouping id, which distinguishes subtotals from null dimension values: it adds
    4 when lines are rolled up, 2 for states and 1 for segments. Groups without an active policy
    are excluded.
    """
    dimensions = ["ramo", "estado", "segmento"]
    total_columns = ["total_apolices", "total_premios", "total_sinistros", "total_pago"]
    aggregates = [total(name).alias(name) for name in total_columns]
    paid_totals = links.claim_totals(claims.filter(is_paid()))
    policy_totals = links.deduplicate_policies(
        policies,
        "cliente_id",
        "ramo",
        F.when(is_active(), 1).alias("total_apolices"),
        F.when(is_active(), F.col("premio_anual")).alias("total_premios"),
    ).join(
        paid_totals.withColumnRenamed("qtd_sinistros", "total_sinistros"),
        "apolice_id",
        "left",
    )
    # The cube expands each input row eight times, so pre-aggregate policies to its finest grain.
    base_totals = (
        policy_totals.groupBy("cliente_id", "ramo")
        .agg(*aggregates)
        .join(customers, "cliente_id", "left")
        .groupBy(*dimensions)
        .agg(*aggregates)
    )
    cube = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("long").alias("nivel"), *aggregates
    )
    return with_loss_ratio_health(
        cube.filter(F.col("total_apolices") > 0).select("nivel", *base_totals.columns)
    )


def loss_concentration(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Rank customers by paid claim amount, with their cumulative share of the total.

    ``nucleo_80`` flags the smallest set of top-ranked customers that accounts for 80% of the total.
    """
    paid_amount = F.col("total_pago")
    cumulative_paid = F.col("pago_acumulado")
    grand_total = F.col("whole")
    policy_customers = links.deduplicate_policies(
        policies.filter(known("cliente_id")), "cliente_id"
    )
    customer_totals = checkpoint(
        links.claim_totals(claims.filter(is_paid()))
        .join(policy_customers, "apolice_id")
        .groupBy("cliente_id")
        .agg(F.sum(paid_amount).alias("total_pago"))
        .filter(paid_amount > 0)
    )
    ranked_customers = SlicedWindow.over(
        customer_totals, [], [-paid_amount, "cliente_id"]
    ).measure(
        posicao=measures.position(),
        pago_acumulado=measures.running_sum(paid_amount),
        whole=measures.group_sum(paid_amount),
    )
    return ranked_customers.select(
        "cliente_id",
        paid_amount,
        "posicao",
        cumulative_paid,
        percentage(cumulative_paid, grand_total).alias("participacao_acumulada_pct"),
        ((cumulative_paid - paid_amount) * 100 < grand_total * CORE_SHARE_PCT).alias(
            "nucleo_80"
        ),
    )
