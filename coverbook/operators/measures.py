"""Window functions that can be computed slice by slice; see ``operators.sliced_window``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into a within-slice part and a cross-slice part."""

    inside: Callable[[WindowSpec], Column]
    """Evaluates the function over the ordered rows of one slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into a single value, given the rows' sort key."""
    outside: Callable[[Column, WindowSpec], Column]
    """Computes the contribution of the other slices, given the summaries in slice order."""
    merge: Callable[[Column, Column], Column]
    """Combines the within-slice and cross-slice parts into the final result."""


def _so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rangeBetween(Window.unboundedPreceding, -1)


def _full_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column | str) -> WindowMeasure:
    """Sum the non-null values through the current row; null if there are none."""
    return WindowMeasure(
        inside=lambda window: F.sum(value).over(_so_far(window)),
        summary=lambda _: F.sum(value),
        outside=lambda sums, slices: F.sum(sums).over(_preceding_frame(slices)),
        merge=lambda inside, outside: F.coalesce(inside + outside, inside, outside),
    )


def running_max(value: Column | str) -> WindowMeasure:
    """Return the maximum non-null value through the current row; null if there is none."""
    return WindowMeasure(
        inside=lambda window: F.max(value).over(_so_far(window)),
        summary=lambda _: F.max(value),
        outside=lambda maxima, slices: F.max(maxima).over(_preceding_frame(slices)),
        merge=F.greatest,
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Sum the non-null values over the row's entire group."""
    return WindowMeasure(
        inside=lambda window: F.sum(value).over(_full_frame(window)),
        summary=lambda _: F.sum(value),
        outside=lambda sums, slices: F.sum(sums).over(_full_frame(slices)),
        merge=lambda inside, outside: F.coalesce(outside, inside),
    )


def running_count(condition: Column) -> WindowMeasure:
    """Count the rows that match the condition, up to and including the current row."""
    return running_sum(F.when(condition, 1).otherwise(0))


def group_count(condition: Column) -> WindowMeasure:
    """Count the rows in the entire group that match the condition."""
    return group_sum(F.when(condition, 1).otherwise(0))


def position() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_size() -> WindowMeasure:
    """Count the rows in the current row's group."""
    return group_sum(F.lit(1))


def last_non_null(value: Column) -> WindowMeasure:
    """Return the last non-null value through the current row (forward fill), for as-of joins."""
    return WindowMeasure(
        inside=lambda window: F.last(value, ignorenulls=True).over(_so_far(window)),
        summary=lambda key: F.max_by(value, F.when(value.isNotNull(), key)),
        outside=lambda values, slices: F.last(values, ignorenulls=True).over(
            _preceding_frame(slices)
        ),
        merge=F.coalesce,
    )


def _offset_measure(
    value: Column | str, offset_fn: Callable, boundary_fn: Callable
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = F.named_struct(F.lit("value"), value)
    return WindowMeasure(
        inside=lambda window: offset_fn(wrapped).over(window),
        summary=lambda key: boundary_fn(wrapped, key),
        outside=lambda boundary_values, slices: offset_fn(boundary_values).over(slices),
        merge=lambda inside, outside: F.coalesce(inside, outside)["value"],
    )


def lag(value: Column | str) -> WindowMeasure:
    """Return the previous row's value; null for the group's first row."""
    return _offset_measure(value, F.lag, F.max_by)


def lead(value: Column | str) -> WindowMeasure:
    """Return the next row's value; null for the group's last row."""
    return _offset_measure(value, F.lead, F.min_by)
