"""Checks for duplicate keys, orphans and childless parents, which can distort report totals."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.functions.arithmetic import total
from coverbook.operators.skew import COPIES, aggregate_by

_KEY_COUNT_COLUMNS = ("linhas", "ids", "ids_repetidos")
_METRIC_COLUMNS = (*_KEY_COUNT_COLUMNS, "pai_nulo", "orfaos", "sem_filhos")


def _count_keys(df: DataFrame, primary_key: str, *foreign_keys: str) -> DataFrame:
    """Count rows, distinct ids and duplicated ids, grouped by ``foreign_keys`` if given."""
    ids = df.select(primary_key, *foreign_keys)
    count_exprs = (
        F.sum(COPIES).alias("linhas"),
        F.count("*").alias("ids"),
        F.count_if(F.col(COPIES) > 1).alias("ids_repetidos"),
    )
    if foreign_keys:
        return aggregate_by(ids, foreign_keys, *count_exprs, once_per=primary_key)
    return aggregate_by(ids, [primary_key], F.count("*").alias(COPIES)).agg(
        *count_exprs
    )


def _finding_struct(table_name: str, **counts: Column) -> Column:
    metrics = (
        counts.get(name, F.lit(0)).cast("long").alias(name) for name in _METRIC_COLUMNS
    )
    return F.struct(F.lit(table_name).alias("tabela"), *metrics)


def _check_referential_integrity(
    table_name: str, parents: DataFrame, join_key: str, children: dict[str, DataFrame]
) -> DataFrame:
    """Audit a parent table against its child tables, given as :func:`_count_keys` per parent."""
    joined = parents.select(join_key).distinct().withColumn("known", F.lit(True))
    for name, key_counts in children.items():
        joined = joined.join(
            key_counts.select(join_key, F.struct(*_KEY_COUNT_COLUMNS).alias(name)),
            join_key,
            "full",
        )

    is_null_key = F.col(join_key).isNull()
    is_orphan = ~is_null_key & F.col("known").isNull()
    child_findings = [
        _finding_struct(
            name,
            **{metric: F.sum(F.col(name)[metric]) for metric in _KEY_COUNT_COLUMNS},
            pai_nulo=F.sum(F.when(is_null_key, F.col(name)["ids"])),
            orfaos=F.sum(F.when(is_orphan, F.col(name)["ids"])),
        )
        for name in children
    ]
    parent_finding = _finding_struct(
        table_name, sem_filhos=F.count_if(F.coalesce(*children).isNull())
    )
    return joined.agg(
        F.array(parent_finding, *child_findings).alias("findings")
    ).select(F.inline("findings"))


def key_integrity_audit(
    customers: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count each table's rows, distinct ids, duplicated ids and ids with no parent or no child."""
    customer_finding = _finding_struct(
        schema.CUSTOMERS, **{metric: F.col(metric) for metric in _KEY_COUNT_COLUMNS}
    )
    counts_by_customer = {
        schema.POLICIES: _count_keys(policies, "apolice_id", "cliente_id")
    }
    counts_by_policy = {
        schema.CLAIMS: _count_keys(claims, "sinistro_id", "apolice_id"),
        schema.PAYMENTS: _count_keys(payments, "pagamento_id", "apolice_id"),
    }
    findings = [
        _count_keys(customers, "cliente_id").select(
            F.inline(F.array(customer_finding))
        ),
        _check_referential_integrity(
            schema.CUSTOMERS, customers, "cliente_id", counts_by_customer
        ),
        _check_referential_integrity(
            schema.POLICIES, policies, "apolice_id", counts_by_policy
        ),
    ]
    return (
        reduce(DataFrame.unionByName, findings)
        .groupBy("tabela")
        .agg(*(total(name).alias(name) for name in _METRIC_COLUMNS))
    )
