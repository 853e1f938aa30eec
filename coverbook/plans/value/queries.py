"""The customer value reports, run on the book stored in ``book_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.functions.arithmetic import cast_decimals_to_double
from coverbook.plans.value import identity, lifetime, paying
from coverbook.sources.book import CLOSING_DAY, Book


def premium_by_customer(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the policy count, lifetime premium and first and last start dates per customer."""
    return cast_decimals_to_double(
        lifetime.premium_by_customer(Book(spark, book_dir).policies)
    )


def customer_ltv(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the top 30 customers by lifetime value."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(lifetime.customer_ltv(book.customers, book.policies))


def customer_ltv_all(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return every qualifying customer's lifetime value and exact percentile in their segment."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        lifetime.customer_ltv(book.customers, book.policies, limit=None)
    )


def customer_ltv_top(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the top 10 customers by lifetime value."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        lifetime.customer_ltv_top(book.customers, book.policies)
    )


def approx_ltv_percentile(spark: SparkSession, book_dir: str) -> DataFrame:
    """Estimate lifetime value percentiles without the cost of sorting all customers."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        lifetime.approx_ltv_percentile(book.customers, book.policies)
    )


def customer_cohort_value(
    spark: SparkSession, book_dir: str, until: date = CLOSING_DAY
) -> DataFrame:
    """Compare collected premium and paying customer retention across sign-up cohorts."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        paying.customer_cohort_value(
            book.customers, book.policies, book.payments, until
        )
    )


def approx_paying_customers(spark: SparkSession, book_dir: str) -> DataFrame:
    """Estimate distinct paying customers per line of business over time."""
    book = Book(spark, book_dir)
    return paying.approx_paying_customers(book.policies, book.payments)


def customer_identity_groups(spark: SparkSession, book_dir: str) -> DataFrame:
    """Group the customer ids of the same person or company and sum their lifetime value."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        identity.customer_identity_groups(book.customers, book.policies)
    )
