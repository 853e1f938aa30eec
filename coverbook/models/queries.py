"""Entry points that fit and apply each model to the insurance book stored in ``book_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.functions.arithmetic import cast_decimals_to_double
from coverbook.models import anomalies, claims, clusters, fraud, frequency, retention
from coverbook.sources.book import REPORTING_DATE, Book

# By default, hold out the last 13 months of claims and policies. Instalments are far more
# numerous, so only their last six months are held out.
HOLD_OUT_FROM = date(2023, 1, 1)
HOLD_OUT_INSTALMENTS_FROM = date(2023, 8, 1)


def claim_denial_model(
    spark: SparkSession, book_dir: str, cutoff: date = HOLD_OUT_FROM
) -> DataFrame:
    """Predict the denial probability of recent and open claims for triage."""
    book = Book(spark, book_dir)
    return claims.claim_denial_model(book.policies, book.claims, cutoff)


def claim_payout_model(
    spark: SparkSession, book_dir: str, cutoff: date = HOLD_OUT_FROM
) -> DataFrame:
    """Estimate the amount to reserve for a claim at first notice of loss."""
    book = Book(spark, book_dir)
    return cast_decimals_to_double(
        claims.claim_payout_model(book.policies, book.claims, cutoff)
    )


def policy_cancellation_model(
    spark: SparkSession, book_dir: str, cutoff: date = HOLD_OUT_FROM
) -> DataFrame:
    """Predict the cancellation probability of newly issued policies."""
    book = Book(spark, book_dir)
    return retention.policy_cancellation_model(book.customers, book.policies, cutoff)


def instalment_default_model(
    spark: SparkSession, book_dir: str, cutoff: date = HOLD_OUT_INSTALMENTS_FROM
) -> DataFrame:
    """Predict the default probability of upcoming instalments."""
    book = Book(spark, book_dir)
    return retention.instalment_default_model(
        book.customers, book.policies, book.payments, cutoff
    )


def claim_frequency_relativities(spark: SparkSession, book_dir: str) -> DataFrame:
    """Estimate claim frequency for pricing, by line of business, state and risk score."""
    book = Book(spark, book_dir)
    return frequency.claim_frequency_relativities(
        book.customers, book.policies, book.claims
    )


def monthly_claims_forecast(
    spark: SparkSession, book_dir: str, year: int = REPORTING_DATE.year
) -> DataFrame:
    """Forecast monthly claim counts for each line of business."""
    book = Book(spark, book_dir)
    return frequency.monthly_claims_forecast(book.policies, book.claims, year)


def customer_clusters(spark: SparkSession, book_dir: str) -> DataFrame:
    """Segment customers into five clusters."""
    return cast_decimals_to_double(
        clusters.customer_clusters(*Book(spark, book_dir).core_tables())
    )


def claim_anomaly_scores(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return anomaly scores and their components to prioritize claims for fraud review."""
    return anomalies.claim_anomaly_scores(*Book(spark, book_dir).core_tables())


def anomaly_score_backtest(spark: SparkSession, book_dir: str) -> DataFrame:
    """Backtest claim anomaly scores against confirmed fraud cases."""
    scores = claim_anomaly_scores(spark, book_dir)
    return fraud.anomaly_score_backtest(scores, Book(spark, book_dir).inquiries)


def claim_fraud_model(
    spark: SparkSession, book_dir: str, cutoff: date = HOLD_OUT_FROM
) -> DataFrame:
    """Predict the probability of confirmed fraud for recent claims."""
    book = Book(spark, book_dir)
    claim_context = anomalies.build_claim_context(*book.core_tables())
    return fraud.claim_fraud_model(claim_context, book.inquiries, cutoff)
