"""Loss ratio reports for the book stored in ``book_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.functions.arithmetic import cast_decimals_to_double
from coverbook.plans.loss import breakdowns, bridge, by_line, intervals, periods
from coverbook.sources.book import REPORTING_DATE, Book


def active_premium_by_line(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the active policy count and annual premium (the loss ratio denominator) per line."""
    return cast_decimals_to_double(
        by_line.active_premium_by_line(Book(spark, book_dir).policies)
    )


def paid_claims_by_line(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return paid claim totals (the loss ratio numerator) per line."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        by_line.paid_claims_by_line(book.policies, book.claims)
    )


def loss_ratio_by_line(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the ratio of paid claims to active premium for each line of business."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        by_line.loss_ratio_by_line(book.policies, book.claims)
    )


def loss_ratio_cube(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the loss ratio for each combination of line, state and segment."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        breakdowns.loss_ratio_cube(book.customers, book.policies, book.claims)
    )


def loss_concentration(spark: SparkSession, book_dir: str) -> DataFrame:
    """Measure the concentration of paid losses across customers."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        breakdowns.loss_concentration(book.policies, book.claims)
    )


def collected_loss_ratio_monthly(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the monthly cash-basis loss ratio: paid claims over collected premium."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        periods.collected_loss_ratio_monthly(book.policies, book.claims, book.payments)
    )


def earned_loss_ratio_by_year(
    spark: SparkSession, book_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the yearly earned loss ratio: paid claims over premium earned in the year of loss."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        periods.earned_loss_ratio_by_year(book.policies, book.claims, as_of)
    )


def loss_ratio_intervals(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return each line's loss ratio with a bootstrap confidence interval."""
    book = Book(spark, book_dir)
    return intervals.loss_ratio_intervals(book.policies, book.claims)


def loss_ratio_bridge(spark: SparkSession, book_dir: str) -> DataFrame:
    """Attribute the movement in each line's loss ratio to the changes made since the extract."""
    book = Book(spark, book_dir)
    tables = book.policies, book.claims, book.policy_changes, book.claim_changes
    return cast_decimals_to_double(bridge.loss_ratio_bridge(*tables))
