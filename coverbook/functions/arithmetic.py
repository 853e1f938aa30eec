"""Sums and ratios that are exact, independent of row order and safe from division by zero."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

Operand = Column | str | int


def as_column(operand: Operand) -> Column:
    """Convert to a Column, treating a string as a column name and a number as a literal."""
    return F.col(operand) if isinstance(operand, str) else F.lit(operand)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 rather than null when there are none."""
    return zero_if_null(F.sum(value))


def integer_divide(dividend: Operand, divisor: Operand) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def ratio(numerator: Operand, denominator: Operand) -> Column:
    """Return the unrounded ratio as a double, or null when the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percentage(numerator: Operand, denominator: Operand) -> Column:
    """Return the unrounded percentage, or null when the denominator is zero."""
    return ratio(as_column(numerator) * 100, denominator)


def rounded_ratio(numerator: Operand, denominator: Operand, places: int = 2) -> Column:
    """Return the ratio of two integers or decimals, rounded half away from zero.

    Floating-point error misrounds ties such as 2.01 / 2, and Spark's decimal division is itself
    rounded, so this uses a single integer division instead. A ratio too large for a double to
    represent to ``places`` decimal places is returned unrounded.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    scale = 10**places
    unrounded = ratio(numerator, denominator)
    divisor = F.abs(denominator)
    scaled_quotient = integer_divide(
        F.abs(numerator) * (2 * scale) + divisor, divisor * 2
    )
    rounded = F.signum(unrounded).cast("long") * scaled_quotient / scale
    return F.when(F.abs(unrounded) < 2**53 / scale, rounded).otherwise(unrounded)


def rounded_percentage(
    numerator: Operand, denominator: Operand, places: int = 2
) -> Column:
    """Return the percentage, rounded like :func:`rounded_ratio`."""
    return rounded_ratio(as_column(numerator) * 100, denominator, places)


def tile(row_number: Operand, row_count: Operand, num_tiles: int = 4) -> Column:
    """Compute SQL's ``NTILE`` from a 1-based row number and the total row count."""
    row_index = as_column(row_number) - 1
    row_count = as_column(row_count)
    base_size = integer_divide(row_count, num_tiles)
    num_large_tiles = row_count % num_tiles
    return 1 + F.when(
        row_index < num_large_tiles * (base_size + 1),
        integer_divide(row_index, base_size + 1),
    ).otherwise(integer_divide(row_index - num_large_tiles, base_size))


def clamp(value: Operand, low: int, high: int) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to doubles. Apply as a report's last step, after all aggregation."""
    return df.withColumns(
        {
            field.name: F.col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        }
    )
