import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coverbook.operators import measures, skew, width
from coverbook.operators.sliced_window import SlicedWindow
from coverbook.operators.width import Width
from tests.operators.test_skew import (
    HOT_KEY_CASES,
    make_skewed_rows,
    max_partition_rows,
)
from tests.support import assert_same_rows, collect_tuples

ROWS_PER_TASK = 2_000


@pytest.fixture(autouse=True)
def narrow_session(configure, monkeypatch):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(width, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(
        skew, "MAX_ROWS_PER_SHARE", ROWS_PER_TASK // skew.SHARES_PER_PARTITION
    )


def assert_same_rows_in_small_partitions(actual_df, expected_df):
    actual_df = actual_df.localCheckpoint()
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))
    assert max_partition_rows(actual_df) < 2 * ROWS_PER_TASK


def test_partition_count_scales_with_rows_and_never_drops_below_session_config(
    spark, configure
):
    assert Width.for_rows(spark, ROWS_PER_TASK).tasks is None
    assert Width.for_rows(spark, 900 * ROWS_PER_TASK).tasks == 900
    configure({"spark.sql.shuffle.partitions": "1000"})
    assert Width.for_rows(spark, 900 * ROWS_PER_TASK).tasks == 1_000
    configure({width.INITIAL_PARTITIONS_SETTING: "3000"})
    assert Width.for_rows(spark, 900 * ROWS_PER_TASK).tasks == 3_000


@pytest.mark.parametrize("hot", HOT_KEY_CASES)
@pytest.mark.parametrize("once_per", [None, "id"])
def test_salted_join_scales_partition_count(spark, hot, once_per):
    df = make_skewed_rows(spark, HOT_KEY_CASES[hot])
    lookup_df = spark.range(900).toDF("key").distinct()
    expected_df = (df.distinct() if once_per else df).join(lookup_df, "key", "left")
    assert_same_rows_in_small_partitions(
        skew.salted_join(df, lookup_df, "key", "left", once_per), expected_df
    )


@pytest.mark.parametrize(
    ("hot", "distinct"),
    [("one parent", False), *((hot, True) for hot in HOT_KEY_CASES)],
)
def test_sliced_window_scales_partition_count(spark, hot, distinct):
    df = make_skewed_rows(spark, HOT_KEY_CASES[hot])
    numbered_df = SlicedWindow.over(df, ["key"], ["id"], distinct).measure(
        place=measures.position()
    )
    row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy("id")).cast("long")
    )
    expected_df = df.distinct().withColumn("place", row_number)
    assert_same_rows_in_small_partitions(
        numbered_df.select(expected_df.columns), expected_df
    )


@pytest.mark.parametrize("hot", HOT_KEY_CASES)
@pytest.mark.parametrize("once_per", [None, "id"])
def test_aggregation_scales_partition_count_and_preserves_types(spark, hot, once_per):
    df = make_skewed_rows(spark, HOT_KEY_CASES[hot]).withColumn(
        "amount", F.col("id").cast("decimal(18,2)")
    )
    df = df.withColumn("part", F.col("id") % 7)
    keys = ["key", "part"]
    agg_exprs = F.sum("amount").alias("sum"), F.sum(
        skew.COPIES if once_per else F.lit(1)
    ).alias("n")
    reference_df = (
        df.groupBy(df.columns).agg(F.count("*").alias(skew.COPIES)) if once_per else df
    )
    assert_same_rows_in_small_partitions(
        skew.aggregate_by(df, keys, *agg_exprs, once_per=once_per),
        reference_df.groupBy(keys).agg(*agg_exprs),
    )


@pytest.mark.parametrize("hot", HOT_KEY_CASES)
def test_deduplication_scales_partition_count(spark, hot):
    df = make_skewed_rows(spark, HOT_KEY_CASES[hot])
    assert_same_rows_in_small_partitions(
        skew.deduplicate_by_id(df, "id"), df.distinct()
    )
