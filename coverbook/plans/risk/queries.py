"""Customer risk reports for the book stored in ``book_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.functions.arithmetic import cast_decimals_to_double
from coverbook.plans.risk import experience, profile, ranking, scoring
from coverbook.sources.book import REPORTING_DATE, Book


def claims_by_customer(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the claim count and amount paid per policy holder."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        profile.claims_by_customer(book.policies, book.claims)
    )


def defaults_by_customer(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return billed and defaulted instalment counts per policy holder."""
    book = Book(spark, book_dir)
    return profile.defaults_by_customer(book.policies, book.payments)


def customer_risk_profile(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return every customer's underwriting score with their claim and default metrics."""
    return cast_decimals_to_double(
        profile.customer_risk_profile(*Book(spark, book_dir).core_tables())
    )


def customer_risk_ranking(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the 20 highest-risk customers."""
    return cast_decimals_to_double(
        ranking.customer_risk_ranking(*Book(spark, book_dir).core_tables())
    )


def customer_risk_ranking_all(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the risk ranking for all customers."""
    tables = Book(spark, book_dir).core_tables()
    return cast_decimals_to_double(ranking.customer_risk_ranking(*tables, limit=None))


def customer_risk_top(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return a summary of the 10 highest-risk customers."""
    return cast_decimals_to_double(
        ranking.customer_risk_top(*Book(spark, book_dir).core_tables())
    )


def customer_composite_risk(spark: SparkSession, book_dir: str) -> DataFrame:
    """Rank customers, giving claims and defaults as much weight as the underwriting score."""
    return scoring.customer_composite_risk(*Book(spark, book_dir).core_tables())


def risk_score_backtest(spark: SparkSession, book_dir: str) -> DataFrame:
    """Backtest whether higher underwriting scores correspond to worse customer outcomes."""
    return scoring.risk_score_backtest(*Book(spark, book_dir).core_tables())


def risk_value_matrix(
    spark: SparkSession, book_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Segment the book into a 4x4 matrix by risk and value."""
    return cast_decimals_to_double(
        scoring.risk_value_matrix(*Book(spark, book_dir).core_tables(), as_of)
    )


def customer_experience_rating(
    spark: SparkSession, book_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate claim frequency per customer and line for renewal pricing."""
    book = Book(spark, book_dir)
    return experience.customer_experience_rating(book.policies, book.claims, as_of)
