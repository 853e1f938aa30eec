"""Load a delivery of CSV files into a book of typed tables."""

from collections.abc import Mapping
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from coverbook import schema
from coverbook.concurrency import run_concurrently
from coverbook.functions.arithmetic import total
from coverbook.sources.book import Book
from coverbook.sources.delivery import (
    Delivery,
    parse_lines,
    select_valid_records,
    validate_header_order,
    select_rejected_lines,
)
from coverbook.sources.headed_csv import read_by_header
from coverbook.sources.scratch import staged_briefly

QUARANTINE_TABLE = "linhas_quarentena"

_DIGEST_COLUMNS = {
    schema.CUSTOMERS: ("nome", "data_cadastro", "score_risco"),
    schema.POLICIES: ("ramo", "data_inicio", "premio_anual"),
    schema.CLAIMS: ("causa", "data_ocorrencia", "valor_pago"),
    schema.PAYMENTS: ("status", "data_vencimento", "valor"),
}


def load_delivery(delivery: Delivery, target: Book) -> DataFrame:
    """Write the four core tables and the quarantine table to ``target``, and reconcile every line.

    Existing output is overwritten only after confirming that all four inputs exist and have the
    expected column order. The tables are registered as views in the session. Returns one
    reconciliation row per table and file.
    """
    spark = delivery.spark
    lines_by_table = run_concurrently(spark, schema.CORE_TABLES, delivery.lines)
    with ExitStack() as stack:

        def parse_and_stage(table: str) -> DataFrame:
            parsed_df = stack.enter_context(
                staged_briefly(spark, parse_lines(lines_by_table[table], table))
            )
            validate_header_order(parsed_df, table)
            return parsed_df

        parsed_tables = run_concurrently(spark, lines_by_table, parse_and_stage)
        rejected_df = reduce(
            DataFrame.unionByName,
            (select_rejected_lines(parsed_tables[t], t) for t in parsed_tables),
        )
        stored_tables = target.write(
            {t: select_valid_records(parsed_tables[t]) for t in parsed_tables}
            | {QUARANTINE_TABLE: rejected_df}
        )
    target.register_views()
    return _build_reconciliation(stored_tables)


def load_by_header(
    delivery: Delivery, target: Book, amounts: DecimalType = schema.MONEY
) -> dict[str, DataFrame]:
    """Load CSV files from external systems, mapping columns by header; see ``sources.headed_csv``.

    Amounts are rounded to cents, as the reports expect, unless ``amounts`` is a wider type. Nothing
    is overwritten until every header has been validated. The four stored tables are registered as
    temporary views and returned.
    """
    spark = delivery.spark
    tables = run_concurrently(
        spark,
        schema.CORE_TABLES,
        lambda t: read_by_header(spark, delivery.path(t), t, amounts),
    )
    stored_tables = target.write(tables)
    for name, df in stored_tables.items():
        df.createOrReplaceTempView(name)
    return stored_tables


def build_record_digest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four tables into a common schema: id, parent id and main text, date and number."""

    def select_digest_columns(table: str) -> DataFrame:
        text_col, date_col, numeric_col = _DIGEST_COLUMNS[table]
        parent_id = (
            F.col(schema.parent_key(table))
            if table in schema.PARENT_TABLES
            else F.lit(None)
        )
        return tables[table].select(
            F.lit(table).alias("tabela"),
            F.col(schema.key(table)).alias("registro_id"),
            parent_id.cast("long").alias("pai_id"),
            F.col(text_col).alias("texto"),
            F.col(date_col).alias("dia"),
            F.col(numeric_col).cast("double").alias("valor"),
        )

    return reduce(DataFrame.unionByName, map(select_digest_columns, tables))


def _build_reconciliation(stored_tables: dict[str, DataFrame]) -> DataFrame:
    entries_df = stored_tables[QUARANTINE_TABLE].select(
        "tabela", "arquivo", F.col("ocorrencias").alias("rejected")
    )
    for table in schema.CORE_TABLES:
        null_count = sum(
            F.isnull(name).cast("int") for name in schema.SCHEMAS[table].names
        )
        loaded_df = stored_tables[table].select(
            F.lit(table).alias("tabela"), "arquivo", null_count.alias("nulls")
        )
        entries_df = entries_df.unionByName(loaded_df, allowMissingColumns=True)
    return entries_df.groupBy("tabela", "arquivo").agg(
        (F.count("nulls") + total("rejected")).alias("linhas"),
        F.count("nulls").alias("carregadas"),
        total("rejected").alias("rejeitadas"),
        total("nulls").alias("campos_nulos"),
    )
