"""Data quality audits and cleansing jobs for the book stored in ``book_dir``.

Cleaned tables are written to ``output_dir``, or by default to a new shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from coverbook.functions.arithmetic import cast_decimals_to_double
from coverbook.plans.quality import amounts, claims, keys, labels
from coverbook.sources.book import Book
from coverbook.sources.scratch import scratch_folder


def key_integrity_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    """Audit key uniqueness and referential integrity across the four core tables."""
    return keys.key_integrity_audit(*Book(spark, book_dir).core_tables())


def label_standardization(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the book with standard labels, and report the label variants found."""
    target_dir = output_dir or scratch_folder(spark, "labels")
    return labels.standardize_book(Book(spark, book_dir), target_dir)


def amounts_clamped(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the book with clamped amounts, and report the effect on totals."""
    target_dir = output_dir or scratch_folder(spark, "amounts")
    return cast_decimals_to_double(
        amounts.clamp_book(Book(spark, book_dir), target_dir)
    )


def claims_validation(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid claims to separate tables, and return each validation result."""
    target_dir = output_dir or scratch_folder(spark, "validation")
    return claims.validate_claims(Book(spark, book_dir), target_dir)
