"""Entry points for the batch jobs, which run on the book stored in ``book_dir``.

Output tables are written to ``output_dir``, which defaults to a new directory in the shared scratch
space. The CSV jobs restore the book's archived deliveries to files and reprocess them.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from coverbook import schema
from coverbook.functions.arithmetic import cast_decimals_to_double
from coverbook.jobs import (
    backfill,
    cleaning,
    erasure,
    exporting,
    loading,
    merging,
    publishing,
)
from coverbook.sources.book import CLOSING_DAY, REPORTING_DATE, Book
from coverbook.sources.csv_inference import infer_file_schemas
from coverbook.sources.delivery import (
    parse_lines,
    select_valid_records,
    restore_delivery,
)
from coverbook.sources.scratch import scratch_folder

# By default a customer is dormant after two years without any activity.
DORMANT_BEFORE = REPORTING_DATE.replace(year=REPORTING_DATE.year - 2)


def csv_claims_read(spark: SparkSession, book_dir: str) -> DataFrame:
    """Parse the claim CSV files and return the valid, typed records."""
    delivery = restore_delivery(Book(spark, book_dir).csv_lines, [schema.CLAIMS])
    parsed_df = parse_lines(delivery.lines(schema.CLAIMS), schema.CLAIMS)
    return cast_decimals_to_double(select_valid_records(parsed_df).drop("arquivo"))


def csv_schema_inference(spark: SparkSession, book_dir: str) -> DataFrame:
    """Infer the schema of each delivered file, ignoring its declared schema."""
    return infer_file_schemas(Book(spark, book_dir).csv_lines)


def csv_portfolio_load(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all delivered files and count the loaded and rejected lines per file."""
    archive_df = Book(spark, book_dir).csv_lines
    target_book = Book(spark, output_dir or scratch_folder(spark, "load"))
    return loading.load_delivery(restore_delivery(archive_df), target_book)


def csv_to_summary_reports(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load all delivered files and publish the five short reports on them."""
    delivery = restore_delivery(Book(spark, book_dir).csv_lines)
    target_dir = output_dir or scratch_folder(spark, "summary")
    return publishing.summarize_delivery(delivery, target_dir, as_of)


def full_reports_publish(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Publish the five full reports on the book."""
    target_dir = output_dir or scratch_folder(spark, "reports")
    return publishing.publish_reports(Book(spark, book_dir), target_dir, as_of)


def lapse_risk_backfill(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    last: date = CLOSING_DAY,
) -> DataFrame:
    """Backfill the lapse risk bands for each month end in the year up to ``last``."""
    target_dir = output_dir or scratch_folder(spark, "backfill")
    first = last - timedelta(days=364)
    history_df = backfill.backfill_lapse_history(
        Book(spark, book_dir), target_dir, first, last
    )
    return cast_decimals_to_double(history_df)


def csv_portfolio_export(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the four core tables as CSV, with control totals per column."""
    tables = dict(zip(schema.CORE_TABLES, Book(spark, book_dir).core_tables()))
    target_dir = output_dir or scratch_folder(spark, "export")
    return cast_decimals_to_double(exporting.export_tables(tables, target_dir))


def masked_customer_export(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the customers as CSV without their names."""
    target_dir = output_dir or scratch_folder(spark, "masked")
    return exporting.export_masked_customers(
        Book(spark, book_dir).customers, target_dir
    )


def policies_upsert(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the policy change feed and return the current policies."""
    book = Book(spark, book_dir)
    target_dir = output_dir or scratch_folder(spark, "policies")
    current_df = merging.merge_policy_changes(
        book.policies, book.policy_changes, target_dir
    )
    return cast_decimals_to_double(current_df)


def claims_upsert_restatement(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving and corrected claims, and flag the monthly paid totals that changed."""
    book = Book(spark, book_dir)
    target_dir = output_dir or scratch_folder(spark, "claims")
    return cast_decimals_to_double(
        merging.merge_claim_changes(book.claims, book.claim_changes, target_dir)
    )


def clean_book_publish(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the book without duplicates, misspelled labels or orphans, and reconcile all rows."""
    target_dir = output_dir or scratch_folder(spark, "clean")
    return cast_decimals_to_double(
        cleaning.publish_clean_book(Book(spark, book_dir), target_dir)
    )


def dormant_customer_erasure(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    cutoff: date = DORMANT_BEFORE,
) -> DataFrame:
    """Write the book without its long-dormant customers, and list what was removed."""
    target_dir = output_dir or scratch_folder(spark, "erasure")
    return erasure.erase_dormant_customers(Book(spark, book_dir), target_dir, cutoff)
