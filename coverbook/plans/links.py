"""Join and aggregation helpers for reports that deduplicate their inputs.

Rows that share an id are assumed to be exact duplicates. Callers must filter and project claim or
instalment inputs to the rows and columns they need, with the id as the first column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import zero_if_null
from coverbook.functions.predicates import is_defaulted, is_paid
from coverbook.operators.skew import (
    deduplicate_by_id,
    salted_join,
    salted_join_totals,
    aggregate_by,
)
from coverbook.operators.width import Width


def deduplicate_policies(
    policies: DataFrame, *columns: Column | str, width: Width | None = None
) -> DataFrame:
    """Return one row per policy with its id and the given columns.

    ``policies`` is sampled to size the shuffle, so it should be a scan or a checkpoint. Other inputs
    require an explicit ``width`` and must not contain heavily duplicated policies.
    """
    projected = policies.select("apolice_id", *columns)
    if width:
        return width.spread(projected, "apolice_id").distinct()
    return deduplicate_by_id(projected, "apolice_id")


def join_policies(
    df: DataFrame, unique_policies: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate claims or instalments and join them to a table with one row per policy."""
    return salted_join(df, unique_policies, "apolice_id", how, once_per=df.columns[0])


def aggregate_with_policies(
    df: DataFrame, unique_policies: DataFrame, *aggregates: Column, only: Column
) -> DataFrame:
    """Compute counts and sums per policy over the :func:`join_policies` rows matching ``only``."""
    id_column = df.columns[0]
    return salted_join_totals(
        df, unique_policies, "apolice_id", *aggregates, only=only, once_per=id_column
    )


def join_customers(
    policies: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate policies and join them to their customers."""
    return salted_join(policies, customers, "cliente_id", how, once_per="apolice_id")


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join ``totals`` on its first column, filling missing totals with 0."""
    join_key, *total_columns = totals.columns
    return df.join(totals, join_key, "left").withColumns(
        {name: zero_if_null(name) for name in total_columns}
    )


def totals_by_policy(
    df: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and sums of deduplicated claims or instalments per policy and ``by``."""
    return aggregate_by(df, ["apolice_id", *by], *aggregates, once_per=df.columns[0])


def claim_totals(claims: DataFrame) -> DataFrame:
    """Return the claim count (``qtd_sinistros``) and paid amount (``total_pago``) per policy."""
    paid_amount = F.when(is_paid(), F.col("valor_pago")).alias("paid")
    return totals_by_policy(
        claims.select("sinistro_id", "apolice_id", paid_amount),
        F.count("*").alias("qtd_sinistros"),
        F.sum("paid").alias("total_pago"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Count total and defaulted instalments per policy."""
    return totals_by_policy(
        payments.select(
            "pagamento_id", "apolice_id", is_defaulted().alias("defaulted")
        ),
        F.count("*").alias("total_pagamentos"),
        F.count_if("defaulted").alias("pgtos_inadimplentes"),
    )
