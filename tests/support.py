"""Helpers for building test tables and comparing results."""

import json
import math
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from coverbook import schema
from coverbook.catalog import get_query_sql, load_sql
from coverbook.functions.arithmetic import cast_decimals_to_double
from coverbook.sources import files

_PARSERS = {
    schema.MONEY: lambda value: Decimal(str(value)),
    schema.DATE: lambda value: date.fromisoformat(str(value)),
    schema.TIME: lambda value: datetime.fromisoformat(str(value)),
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts, parsing amounts and dates. Missing columns are null."""
    columns = {}
    for field in schema.SCHEMAS[table_name]:
        parse = _PARSERS.get(field.dataType, lambda value: value)
        values = (row.get(field.name) for row in rows)
        columns[field.name] = [
            None if value is None else parse(value) for value in values
        ]
    assert all(set(row) <= set(columns) for row in rows)
    return pa.table(columns, schema=to_arrow_schema(schema.SCHEMAS[table_name]))


def make_rows(columns, *values, **common_fields):
    """Build dicts from space-separated column names, one tuple per row, and common fields."""
    return [
        common_fields | dict(zip(columns.split(), row, strict=True)) for row in values
    ]


def make_dataframe(spark, table_name, rows=()):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schema.SCHEMAS[table_name]
    )


def write_book(folder, **tables):
    """Write a book as Parquet files, using empty tables for any not provided."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in schema.SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def run_sql(book_path, sql):
    """Run a DuckDB query against a book's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in schema.SCHEMAS:
            connection.read_parquet(f"{book_path}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_tuples(df, *columns):
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def column(df, name):
    return [value for (value,) in collect_tuples(df, name)]


def _sort_key(row):
    rounded_values = (
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )
    return [(value is None, 0 if value is None else value) for value in rounded_values]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected, ordered=False):
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_reference_sql(result_df, query, book_path):
    """Assert that the result has the same columns and rows as the query's reference SQL."""
    expected_columns, expected_rows = run_sql(book_path, get_query_sql(query))
    assert result_df.columns == expected_columns
    assert_same_rows(collect_tuples(cast_decimals_to_double(result_df)), expected_rows)


def assert_quarantined(quarantine_df, book_path, tables=schema.CORE_TABLES):
    """Assert that exactly the rejected lines are quarantined, with their original file names."""
    rejected_sql = f"FROM ({load_sql('jobs/csv_verdicts')}) WHERE NOT loads AND tabela IN {list(tables)}"
    _, expected = run_sql(
        book_path,
        f"SELECT tabela, arquivo, texto, count(*) {rejected_sql} GROUP BY ALL",
    )
    assert any(len(file_name) >= 300 for _, file_name, _, _ in expected)
    # Streaming jobs record a line once per batch it appears in, so sum the counts across batches.
    occurrences_df = quarantine_df.groupBy("tabela", "arquivo", "texto").sum(
        "ocorrencias"
    )
    assert_same_rows(collect_tuples(occurrences_df), expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _capture_completed_stages(spark, action):
    """Run the action and return the stages that completed during it, from Spark's event log."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(log_path.stat().st_size)
        action()
        listener_bus.waitUntilEmpty()
        events = [
            json.loads(line)
            for line in log_file
            if b"SparkListenerStageCompleted" in line[:50]
        ]
    return [event["Stage Info"] for event in events]


def _count_records_read(stage, source):
    metric_name = f"internal.metrics.{source}.recordsRead"
    return sum(
        metric["Value"]
        for metric in stage["Accumulables"]
        if metric.get("Name") == metric_name
    )


def measure_rows_read(spark, action):
    """Return the number of rows Spark reads from files while the action runs."""
    return sum(
        _count_records_read(stage, "input")
        for stage in _capture_completed_stages(spark, action)
    )


def measure_shuffled_rows_per_task(spark, action):
    """Return the highest per-stage average of shuffle records read per task."""
    stages = _capture_completed_stages(spark, action)
    return max(
        _count_records_read(s, "shuffle.read") / max(s["Number of Tasks"], 1)
        for s in stages
    )


def measure_bytes_spilled(spark, action):
    """Return the number of bytes spilled to disk while the action runs."""
    metrics = (
        metric
        for stage in _capture_completed_stages(spark, action)
        for metric in stage["Accumulables"]
    )
    return sum(
        m["Value"]
        for m in metrics
        if m.get("Name") == "internal.metrics.diskBytesSpilled"
    )


class Interrupted(Exception):
    """Raised to simulate a job interruption."""


def interrupt_after_write(monkeypatch, path_substring, times=1):
    """Raise ``Interrupted`` after ``times`` table writes to paths containing ``path_substring``."""
    original_write_table = files.write_table
    write_counter = count(1)

    def write_then_interrupt(df, folder, name, **options):
        stored_df = original_write_table(df, folder, name, **options)
        if path_substring in files.join(folder, name) and next(write_counter) == times:
            raise Interrupted
        return stored_df

    monkeypatch.setattr(files, "write_table", write_then_interrupt)


def list_data_files(folder):
    """Return the names of all part files under a folder. Each write produces unique names."""
    return {path.name for path in Path(folder).rglob("part-*")}
