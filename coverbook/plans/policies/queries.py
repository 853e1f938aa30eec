"""Policy reports for the book stored in ``book_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.functions.arithmetic import cast_decimals_to_double
from coverbook.functions.dates import month_ends
from coverbook.plans.policies import history, renewals
from coverbook.sources import files
from coverbook.sources.book import (
    CLOSING_DAY,
    FIRST_DAY,
    LAST_CHANGE_DAY,
    REPORTING_DATE,
    Book,
)
from coverbook.sources.scratch import scratch_folder


def policy_renewal_chains(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return each policy's original start date, renewal count and cumulative premium."""
    return cast_decimals_to_double(
        renewals.policy_renewal_chains(Book(spark, book_dir).policies)
    )


def policy_retention_rates(
    spark: SparkSession, book_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the retention rate of expired policies per line and quarter."""
    return cast_decimals_to_double(
        renewals.policy_retention_rates(Book(spark, book_dir).policies, as_of)
    )


def policy_version_history(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the policy version history to ``apolices_versoes``, overwriting any existing table."""
    book = Book(spark, book_dir)
    versions = history.policy_version_history(book.policies, book.policy_changes)
    target_dir = output_dir or scratch_folder(spark, "versions")
    return cast_decimals_to_double(
        files.write_table(versions, target_dir, "apolices_versoes")
    )


def active_premium_month_end(
    spark: SparkSession,
    book_dir: str,
    start: date = REPORTING_DATE,
    end: date = LAST_CHANGE_DAY,
) -> DataFrame:
    """Return month-end active premium, both as reported and corrected for late-arriving changes."""
    book = Book(spark, book_dir)
    snapshot_dates = month_ends(start, end)
    return cast_decimals_to_double(
        history.active_premium_month_end(
            book.policies, book.policy_changes, snapshot_dates
        )
    )
