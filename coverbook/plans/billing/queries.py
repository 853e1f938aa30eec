"""Billing report queries over the book stored in ``book_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.functions.arithmetic import cast_decimals_to_double
from coverbook.plans.billing import arrears, lapse, ledger
from coverbook.sources.book import REPORTING_DATE, Book


def payment_summary_by_policy(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return one billing summary row per policy."""
    return lapse.payment_summary_by_policy(Book(spark, book_dir).payments)


def active_policy_aging(
    spark: SparkSession, book_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each active policy with the number of days since its last due date."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        lapse.active_policy_aging(book.policies, book.payments, as_of)
    )


def lapse_risk(
    spark: SparkSession, book_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return all policies at risk of lapsing, with the cumulative premium at risk."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        lapse.lapse_risk(book.policies, book.payments, as_of)
    )


def lapse_risk_top(
    spark: SparkSession, book_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the ten at-risk policies with the most days since their last due date."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        lapse.lapse_risk_top(book.policies, book.payments, as_of)
    )


def unpaid_active_policies(
    spark: SparkSession, book_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return unpaid active policies and their outstanding amounts for collections."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        arrears.unpaid_active_policies(book.policies, book.payments, as_of)
    )


def premium_billing_gaps(
    spark: SparkSession, book_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report policies billed more or less than their contractual premium."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        arrears.premium_billing_gaps(book.policies, book.payments, as_of)
    )


def default_streaks(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return streaks of at least three consecutive defaults per policy."""
    return cast_decimals_to_double(
        arrears.default_streaks(Book(spark, book_dir).payments)
    )


def payment_status_roll_rates(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return transition rates between payment statuses, such as late to paid or defaulted."""
    book = Book(spark, book_dir)
    return arrears.payment_status_roll_rates(book.policies, book.payments)


def policy_ledger(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the ledger entries and running balance for each policy."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(ledger.policy_ledger(book.claims, book.payments))


def claims_payment_standing(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return each claim with its policy's payment status as of the loss date."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        ledger.claims_payment_standing(book.claims, book.payments)
    )
