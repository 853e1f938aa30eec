"""Row predicates. Label matching is sensitive to case, whitespace and accents."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverbook import schema


def is_active() -> Column:
    """Match policies with an active status, regardless of end date."""
    return F.col("status") == schema.ACTIVE


def earns_premium() -> Column:
    """Match active or expired policies; cancelled policies generate no revenue."""
    return F.col("status").isin(schema.ACTIVE, schema.EXPIRED)


def has_term() -> Column:
    """Match policies with non-null start and end dates and a term of at least one day."""
    return F.col("data_inicio") < F.col("data_fim")


def is_paid() -> Column:
    """Match paid claims or instalments."""
    return F.col("status") == schema.PAID


def is_denied() -> Column:
    """Match denied claims."""
    return F.col("status") == schema.DENIED


def is_decided() -> Column:
    """Match paid or denied claims."""
    return F.col("status").isin(schema.PAID, schema.DENIED)


def is_open() -> Column:
    """Match claims that are under review or on appeal."""
    return F.col("status").isin(schema.UNDER_REVIEW, schema.ON_APPEAL)


def is_defaulted() -> Column:
    """Match defaulted instalments. Late instalments do not count as defaults."""
    return F.col("status") == schema.DEFAULTED


def is_delete() -> Column:
    """Match change records that delete a policy."""
    return F.col("operacao") == schema.DELETE


def known(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return reduce(and_, map(F.isnotnull, columns))


def holds(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))
