"""Strict validation and parsing of CSV lines.

Spark's CSV reader is permissive: it drops blank lines, repairs malformed quotes and parses
``"1,50"`` (decimal comma) as 150. Loads that must reconcile every line validate with these patterns
instead. A field that starts with a double quote is quoted, with inner quotes doubled. Nothing is
trimmed, backslashes are literal characters, and an empty field, quoted or not, is null.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from coverbook import schema

INTEGER = r"-?\d{1,18}"
MONEY = r"-?\d{1,16}(?:\.\d{1,2})?"
NUMBER = r"-?\d++(?:\.\d++)?"

_DAY_OF_ANY_YEAR = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = rf"\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
DATE = rf"(?:(?!0000)\d{{4}}-(?:{_DAY_OF_ANY_YEAR})|(?:{_LEAP_YEAR})-02-29)"

# Possessive quantifiers keep matching linear and stack depth constant for fields of any length.
_ANY_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_VALUE_PATTERNS = {schema.INTEGER: INTEGER, schema.MONEY: MONEY, schema.DATE: DATE}


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _field_pattern(data_type: DataType, required: bool = False) -> str:
    if data_type == schema.TEXT:
        return _ANY_FIELD
    value_pattern = (
        _VALUE_PATTERNS[data_type] if required else f"(?:{_VALUE_PATTERNS[data_type]})?"
    )
    return f'(?:"{value_pattern}"|{value_pattern})'


def is_well_quoted(line: Column) -> Column:
    """Check whether every quoted field is closed, with nothing after its closing quote."""
    return ~line.contains('"') | matches_fully(line, f"{_ANY_FIELD}(?:,{_ANY_FIELD})*+")


def is_record(line: Column, table_schema: StructType) -> Column:
    """Check whether the line has one correctly typed field per column, with the first non-empty."""
    patterns = (
        _field_pattern(field.dataType, i == 0) for i, field in enumerate(table_schema)
    )
    return matches_fully(line, ",".join(patterns))


def is_header(line: Column, table_schema: StructType) -> Column:
    """Check whether the line lists the schema's column names in order."""
    names = map(re.escape, table_schema.names)
    return matches_fully(line, ",".join(f'(?:"{name}"|{name})' for name in names))


def fields(line: Column) -> Column:
    """Split a correctly quoted line into an array of unquoted field values."""

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_ANY_FIELD}),")
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def cast_fields(values: Column, table_schema: StructType) -> list[Column]:
    """Cast the output of :func:`fields` to the schema's typed, named columns."""
    return [
        F.when(values[i] != "", values[i]).cast(field.dataType).alias(field.name)
        for i, field in enumerate(table_schema)
    ]


def rejection_reason(line: Column, table_schema: StructType) -> Column:
    """Classify a rejected line: header, bad quoting, wrong field count, missing id or bad type."""
    return (
        F.when(is_header(line, table_schema), "cabecalho")
        .when(~is_well_quoted(line), "aspas")
        .when(F.size(fields(line)) != len(table_schema), "campos")
        .when(line.rlike('^(?:"")?,'), "sem_id")
        .otherwise("tipo")
    )
