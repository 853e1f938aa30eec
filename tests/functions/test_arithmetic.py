import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import clamp, rounded_ratio, tile
from tests.support import column

CENTS = st.integers(-(10**12), 10**12) | st.integers(-400, 400)


def reference_rounded_ratio(numerator, denominator):
    if denominator == 0:
        return None
    hundredths = Fraction(100 * numerator, denominator)
    return (
        int(math.copysign(math.floor(abs(hundredths) + Fraction(1, 2)), hundredths))
        / 100
    )


def compute_rounded_ratios(spark, pairs):
    amounts = [[Decimal(cents) / 100 for cents in pair] for pair in pairs]
    df = spark.createDataFrame(amounts, "a decimal(18,2), b decimal(18,2)")
    return column(df.select(rounded_ratio("a", "b").alias("ratio")), "ratio")


@given(st.lists(st.tuples(CENTS, CENTS), min_size=50, max_size=200))
@example([(201, 200), (-201, 200), (201, -200), (5, 0), (0, 0), (1, 8)])
def test_rounded_ratio_rounds_half_away_from_zero(spark, pairs):
    assert compute_rounded_ratios(spark, pairs) == [
        reference_rounded_ratio(*pair) for pair in pairs
    ]


def test_rounded_ratio_does_not_return_negative_zero(spark):
    assert str(compute_rounded_ratios(spark, [(-1, 1_000_000)])) == "[0.0]"


def test_rounded_ratio_does_not_overflow(spark):
    assert compute_rounded_ratios(spark, [(10**18 - 1, 1)]) == [pytest.approx(1e18)]


@pytest.mark.parametrize("tiles", [1, 4, 7])
def test_tile_matches_ntile(spark, tiles):
    df = spark.range(1, 30).select(
        "id", F.explode(F.sequence(F.lit(1), "id")).alias("place")
    )
    expected = F.ntile(tiles).over(Window.partitionBy("id").orderBy("place"))
    assert all(
        column(
            df.select((tile("place", "id", tiles) == expected).alias("same")), "same"
        )
    )


def test_clamp_preserves_nulls_and_has_inclusive_bounds(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (5,), (9,), (10,)], "value long")
    assert column(df.select(clamp("value", 1, 9).alias("v")), "v") == [
        None,
        1,
        1,
        5,
        9,
        9,
    ]
