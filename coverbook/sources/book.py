"""A book of business: the insurer's tables, stored in one folder as ``<table>.parquet``."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook import schema
from coverbook.concurrency import run_concurrently
from coverbook.sources import files

# Default reporting period for queries on a stored book. The extract covers FIRST_DAY to
# CLOSING_DAY, and the change feeds continue from there.
FIRST_DAY = date(2019, 1, 1)
CLOSING_DAY = date(2024, 1, 31)
REPORTING_DATE = date(2024, 2, 1)
LAST_CHANGE_DAY = date(2024, 7, 31)


@dataclass(frozen=True)
class Book:
    """Lazy access to the tables in ``folder``, each with its declared schema.

    Every table except customers may contain duplicates, and rows that share an id are identical.
    All columns other than the id are nullable.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's path, which may be a single file or a folder of files."""
        return files.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.schema(schema.SCHEMAS[name]).parquet(self.path(name))

    def write(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write or overwrite the named tables concurrently, and return them as stored."""

        def write_one(name: str) -> DataFrame:
            return files.write_table(tables[name], self.folder, f"{name}.parquet")

        return run_concurrently(self.spark, tables, write_one)

    def revised(self, folder: str) -> "Book":
        """Return an output book for revised tables. Its folder must differ from this book's."""
        if files.qualify_path(self.spark, folder) == files.qualify_path(
            self.spark, self.folder
        ):
            raise ValueError(
                f"The tables in {folder} cannot be rewritten while they are read."
            )
        return Book(self.spark, folder)

    def core_tables(self) -> tuple[DataFrame, ...]:
        """Return customers, policies, claims and payments, in that order."""
        return tuple(self.table(name) for name in schema.CORE_TABLES)

    def register_views(self) -> None:
        """Register the four core tables as temporary views."""
        for name in schema.CORE_TABLES:
            self.table(name).createOrReplaceTempView(name)

    @property
    def customers(self) -> DataFrame:
        """One row per customer."""
        return self.table(schema.CUSTOMERS)

    @property
    def policies(self) -> DataFrame:
        """One row per policy term."""
        return self.table(schema.POLICIES)

    @property
    def claims(self) -> DataFrame:
        """One row per claim."""
        return self.table(schema.CLAIMS)

    @property
    def payments(self) -> DataFrame:
        """One row per premium instalment; by far the largest table."""
        return self.table(schema.PAYMENTS)

    @property
    def policy_changes(self) -> DataFrame:
        """Policy inserts, updates and deletes made after the book was extracted."""
        return self.table(schema.POLICY_CHANGES)

    @property
    def claim_changes(self) -> DataFrame:
        """New and corrected claims since the book was extracted."""
        return self.table(schema.CLAIM_CHANGES)

    @property
    def csv_lines(self) -> DataFrame:
        """The archive of delivered CSV files, one row per line."""
        return self.table(schema.CSV_LINES)

    @property
    def inquiries(self) -> DataFrame:
        """Fraud investigations into claims."""
        return self.table(schema.INQUIRIES)
