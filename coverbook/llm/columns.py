"""String and array column expressions whose cost is near-linear in the size of a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def empty_if_null(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating it once rather than per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as running sums or maxima.

    Each pass doubles the step size. Appending to an array one element at a time would be quadratic.
    """

    def apply_pass(acc: Column, power: Column) -> Column:
        step = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < step, value).otherwise(
                combine(acc[i - step], value)
            ),
        )

    def scan(array: Column) -> Column:
        max_power = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_power), array, apply_pass)

    return bind(values, scan)


def prefix_sums(values: Column) -> Column:
    """Return the inclusive cumulative sums of an array."""
    return prefix_scan(values, lambda acc, x: acc + x)


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, scanning from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def extract_match_spans(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start`` and exclusive ``end``, in zero-based code points."""

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(matches, prefix_sums(lengths), build_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(extract_matches(text, pattern), locate_matches)


def excerpts(text: Column, starts: Column, ends: Column) -> Column:
    """Extract each ``[start, end)`` substring, in zero-based code points; empty unless start < end.

    ``substring`` scans a string from the beginning on every call, so the text is sliced in a
    fixed-width encoding (UTF-32) instead.
    """

    def decode_slice(encoded: Column, start: Column, end: Column) -> Column:
        byte_slice = F.substring(encoded, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), byte_slice), "UTF-32")

    return bind(
        F.encode(text, "UTF-32"),
        lambda encoded: F.zip_with(
            starts, ends, lambda start, end: decode_slice(encoded, start, end)
        ),
    )
