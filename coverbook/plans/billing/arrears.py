"""Unbilled and unpaid premium, default streaks and roll rates. Duplicate rows are counted once."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.functions import matrices
from coverbook.functions.arithmetic import ratio, total
from coverbook.functions.dates import days_between, one_year_after, reporting_date
from coverbook.functions.predicates import (
    earns_premium,
    holds,
    is_active,
    is_defaulted,
    is_paid,
    known,
)
from coverbook.operators import measures
from coverbook.operators.sliced_window import SlicedWindow
from coverbook.plans import links
from coverbook.sources.scratch import checkpoint

ROLL_HORIZON = 12

_DUE_ORDER = ("data_vencimento", "pagamento_id")


def _due_date_window(payments: DataFrame, *columns: Column | str) -> SlicedWindow:
    valid_payments = payments.filter(known("apolice_id", "data_vencimento"))
    projected = valid_payments.select("apolice_id", *_DUE_ORDER, *columns)
    return SlicedWindow.over(projected, ["apolice_id"], _DUE_ORDER, distinct=True)


def unpaid_active_policies(
    policies: DataFrame,
    payments: DataFrame,
    as_of: date | None = None,
    grace_days: int = 90,
) -> DataFrame:
    """Return the collections list: active policies unpaid beyond the grace period, with arrears.

    Days without payment are counted from the due date of the last paid instalment, or else from the
    start of cover, so a policy that was never billed is also included.
    """
    due = F.col("data_vencimento")
    last_paid = F.col("ultimo_pago")
    due_payments = payments.filter(due <= reporting_date(as_of))
    paid = (
        due_payments.filter(is_paid())
        .groupBy("apolice_id")
        .agg(F.max(due).alias("ultimo_pago"))
    )
    days_without_payment = days_between(
        F.coalesce(last_paid, "data_inicio"), reporting_date(as_of)
    )
    active = policies.filter(is_active())
    overdue = checkpoint(
        links.deduplicate_policies(
            active, "cliente_id", "ramo", "premio_anual", "data_inicio"
        )
        .join(paid, "apolice_id", "left")
        .withColumn("dias_sem_pagar", days_without_payment)
        .filter(F.col("dias_sem_pagar") > grace_days)
        .drop("data_inicio")
    )

    unpaid = due_payments.filter(F.col("status").isin(schema.LATE, schema.DEFAULTED))
    arrears = (
        links.join_policies(
            unpaid.select("pagamento_id", "apolice_id", due, "valor"), overdue
        )
        .filter(last_paid.isNull() | (due > last_paid))
        .groupBy("apolice_id")
        .agg(
            F.count("*").alias("pgtos_em_aberto"),
            F.sum("valor").alias("valor_em_aberto"),
        )
    )
    return links.with_totals(overdue, arrears)


def premium_billing_gaps(
    policies: DataFrame,
    payments: DataFrame,
    as_of: date | None = None,
    tolerance_pct: int = 1,
) -> DataFrame:
    """Return completed one-year terms whose instalments do not sum to the annual premium.

    All instalments due within the term are included, regardless of status. A negative ``diferenca``
    is premium that was never billed.
    """
    start = F.col("data_inicio")
    end = F.col("data_fim")
    due = F.col("data_vencimento")
    completed = (
        earns_premium()
        & (end == one_year_after(start))
        & (end <= reporting_date(as_of))
    )
    terms = checkpoint(
        links.deduplicate_policies(
            policies.filter(completed), "ramo", "premio_anual", start, end
        )
    )
    billed = links.aggregate_with_policies(
        payments.select("pagamento_id", "apolice_id", due, "valor"),
        terms,
        F.count("*").alias("total_pgtos"),
        F.sum("valor").alias("valor_cobrado"),
        only=(start <= due) & (due < end),
    )
    return (
        links.with_totals(terms.drop("data_inicio", "data_fim"), billed)
        .withColumn("diferenca", F.col("valor_cobrado") - F.col("premio_anual"))
        .filter(F.abs("diferenca") * 100 > F.abs("premio_anual") * tolerance_pct)
    )


def default_streaks(payments: DataFrame, min_length: int = 3) -> DataFrame:
    """Return streaks of defaulted instalments per policy; ``em_curso`` flags an ongoing streak.

    Uses gaps and islands: defaults in a streak have the same number of preceding non-defaults.
    """
    defaulted = F.col("defaulted")
    window = _due_date_window(
        payments,
        holds(is_defaulted()).alias("defaulted"),
        F.when(is_defaulted(), F.col("valor")).alias("unpaid"),
    )
    run_ids = {
        "run": measures.running_count(~defaulted),
        "last_run": measures.group_count(~defaulted),
    }
    partials = (
        window.measure(**run_ids)
        .filter(defaulted)
        .groupBy(*window.clustering, "run")
        .agg(
            F.min(F.struct(*_DUE_ORDER)).alias("first"),
            F.max("data_vencimento").alias("fim"),
            F.count("*").alias("length"),
            F.sum("unpaid").alias("unpaid"),
            F.bool_or(F.col("run") == F.col("last_run")).alias("em_curso"),
        )
    )
    first_default = F.min("first")
    return (
        window.width.spread(partials, "apolice_id", "run")
        .groupBy("apolice_id", "run")
        .agg(
            first_default["pagamento_id"].alias("primeiro_pagamento_id"),
            first_default["data_vencimento"].alias("inicio"),
            F.max("fim").alias("fim"),
            F.sum("length").alias("qtd_pagamentos"),
            total("unpaid")
            .cast(partials.schema["unpaid"].dataType)
            .alias("valor_total"),
            F.bool_or("em_curso").alias("em_curso"),
        )
        .filter(F.col("qtd_pagamentos") >= min_length)
        .drop("run")
    )


def _transition_counts(policies: DataFrame, payments: DataFrame) -> DataFrame:
    """Build the matrix of payment status transition counts for each line of business."""
    states = range(len(schema.PAYMENT_STATUSES))
    cells = {
        (start, end): f"moves_{start}_{end}" for start, end in product(states, states)
    }
    state = F.array_position(F.lit(list(schema.PAYMENT_STATUSES)), F.col("status")) - 1
    transition = F.col("before") * len(states) + F.col("state")
    matrix = F.array(
        *(F.array(*(F.sum(cells[start, end]) for end in states)) for start in states)
    )
    window = _due_date_window(
        payments.filter(F.col("status").isin(*schema.PAYMENT_STATUSES)),
        state.alias("state"),
    )
    policy_lines = window.width.spread(
        links.deduplicate_policies(policies, "ramo"), "apolice_id"
    )
    return (
        window.measure(before=measures.lag("state"))
        .filter(known("before"))
        .groupBy(window.clustering)
        .agg(
            *(
                F.count_if(transition == code).alias(name)
                for code, name in enumerate(cells.values())
            )
        )
        .join(policy_lines, "apolice_id")
        .groupBy("ramo")
        .agg(matrix.alias("counts"))
    )


def _transition_probabilities(counts: Column, start: Column) -> Column:
    """Normalise a row of counts to probabilities. A status with no transitions is absorbing."""
    row_total = F.aggregate(
        counts, F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    return F.transform(
        counts,
        lambda count, end: F.coalesce(
            ratio(count, row_total), (end == start).cast("double")
        ),
    )


def payment_status_roll_rates(policies: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute paid/late/defaulted roll rates between consecutive instalments, by line of business.

    ``probabilidade_12`` treats those rates as a Markov chain and projects twelve instalments ahead.
    """
    statuses = F.lit(list(schema.PAYMENT_STATUSES))

    def get_cell(matrix: str) -> Column:
        return F.get(F.get(matrix, "start"), "end")

    return (
        _transition_counts(policies, payments)
        .withColumn("chances", F.transform("counts", _transition_probabilities))
        .withColumn("outlook", matrices.matrix_power(F.col("chances"), ROLL_HORIZON))
        .select("*", F.posexplode(statuses).alias("start", "status_de"))
        .select("*", F.posexplode(statuses).alias("end", "status_para"))
        .select(
            "ramo",
            "status_de",
            "status_para",
            get_cell("counts").alias("transicoes"),
            get_cell("chances").alias("probabilidade"),
            get_cell("outlook").alias(f"probabilidade_{ROLL_HORIZON}"),
        )
    )
