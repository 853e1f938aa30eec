"""Claim report queries over the book stored in ``book_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.functions.arithmetic import cast_decimals_to_double
from coverbook.functions.dates import last_quarter_end
from coverbook.plans.claims import audit, series, settlement, severity, trend
from coverbook.sources.book import REPORTING_DATE, Book


def paid_claims_by_month(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the monthly paid claim totals used by the trend reports."""
    return cast_decimals_to_double(
        trend.paid_claims_by_month(Book(spark, book_dir).claims)
    )


def monthly_claims_trend(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the monthly paid claims trend over the full history."""
    return cast_decimals_to_double(
        trend.monthly_claims_trend(Book(spark, book_dir).claims)
    )


def monthly_claims_recent(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the last twelve rows of the monthly trend, newest first."""
    return cast_decimals_to_double(
        trend.monthly_claims_recent(Book(spark, book_dir).claims)
    )


def claims_trend_by_line_state(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the monthly paid claims trend per line and state."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        series.claims_trend_by_line_state(book.customers, book.policies, book.claims)
    )


def claim_spike_days(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return daily claim totals per state, flagging spikes in claim volume."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        series.claim_spike_days(book.customers, book.policies, book.claims)
    )


def claims_development_triangle(
    spark: SparkSession, book_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the run-off triangle of paid claims up to the last complete quarter."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        settlement.claims_development_triangle(
            book.policies, book.claims, last_quarter_end(as_of)
        )
    )


def claim_reserves(
    spark: SparkSession, book_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate the reserve for unpaid claims per line and loss quarter."""
    book = Book(spark, book_dir)
    paid_until = last_quarter_end(as_of)
    triangle = settlement.claims_development_triangle(
        book.policies, book.claims, paid_until
    )
    return cast_decimals_to_double(settlement.claim_reserves(triangle))


def claim_settlement_curve(
    spark: SparkSession, book_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the time-to-decision survival curve per line, accounting for open claims."""
    book = Book(spark, book_dir)
    return settlement.claim_settlement_curve(book.policies, book.claims, as_of)


def claim_severity_by_cause(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the denial rate and percentiles of payout and settlement days per line and cause."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        severity.claim_severity_by_cause(book.policies, book.claims)
    )


def approx_claim_quantiles(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the approximate median claimed amount and large-loss thresholds per line and year."""
    book = Book(spark, book_dir)
    return severity.approx_claim_quantiles(book.policies, book.claims)


def claims_audit_sample(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return a reproducible, stratified 2% sample of the claims."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        audit.claims_audit_sample(book.policies, book.claims)
    )


def refiled_claims(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return claims that may have been filed, and paid, twice for the same loss."""
    return cast_decimals_to_double(
        audit.find_refiled_claims(Book(spark, book_dir).claims)
    )
