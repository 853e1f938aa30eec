import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from coverbook.operators import measures
from coverbook.operators.sliced_window import (
    SlicedWindow,
    ascending,
    descending_sort_keys,
)
from tests.support import assert_same_rows, column, get_physical_plan, collect_tuples

ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", None, None, "", "rare"]),
        st.sampled_from([None, 5, 5, 5, -(2**63), 2**63 - 1]) | st.integers(-9, 9),
        st.none() | st.integers(-100, 100),
    ),
    min_size=120,
    max_size=300,
)


def table(spark, rows):
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "id long, team string, score long, amount long"
    )


@given(ROWS_STRATEGY, st.sampled_from([["team"], []]))
def test_measures_match_native_window(spark, rows, partition_cols):
    rows, amount = table(spark, rows), F.col("amount")
    window = Window.partitionBy(*partition_cols).orderBy(
        F.desc_nulls_last("score"), "id"
    )
    expr_pairs = {
        "position": (measures.position(), F.row_number().over(window)),
        "so_far": (measures.running_sum(amount), F.sum(amount).over(window)),
        "gains": (
            measures.running_count(amount > 0),
            F.count_if(amount > 0).over(window),
        ),
        "whole": (
            measures.group_sum(amount),
            F.sum(amount).over(Window.partitionBy(*partition_cols)),
        ),
        "before": (measures.lag(amount), F.lag(amount).over(window)),
        "after": (measures.lead(amount), F.lead(amount).over(window)),
        "known": (measures.last_non_null(amount), F.last(amount, True).over(window)),
    }
    sliced_window = SlicedWindow.over(
        rows, partition_cols, [*descending_sort_keys("score"), "id"]
    )
    assert len(sliced_window.cuts) > 5
    assert_same_rows(
        collect_tuples(
            sliced_window.measure(
                **{name: pair[0] for name, pair in expr_pairs.items()}
            ),
            "id",
            *expr_pairs,
        ),
        collect_tuples(
            rows.withColumns({name: pair[1] for name, pair in expr_pairs.items()}),
            "id",
            *expr_pairs,
        ),
    )


@given(ROWS_STRATEGY, st.sampled_from([["team"], []]))
def test_ranks_match_native_window_when_ties_span_slices(spark, rows, partition_cols):
    rows = table(spark, rows)
    native_rank = F.rank().over(
        Window.partitionBy(*partition_cols).orderBy(F.asc_nulls_last("score"))
    )
    ranked_df = SlicedWindow.over(
        rows, partition_cols, [*ascending("score"), "id"]
    ).rank()
    assert_same_rows(
        collect_tuples(ranked_df, "id", "rank"), collect_tuples(rows, "id", native_rank)
    )


@pytest.mark.parametrize("copies", [2, 3_000])
def test_distinct_window_counts_duplicates_once(spark, copies):
    df = spark.range(1_000).union(spark.range(copies).select(F.lit(500)))
    numbered_df = SlicedWindow.over(df, [], ["id"], distinct=True).measure(
        place=measures.position()
    )
    assert_same_rows(
        collect_tuples(numbered_df, "id", "place"), [(i, i + 1) for i in range(1_000)]
    )


def test_hot_key_is_split_across_partitions_when_all_dates_tie(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )
    team = F.when(F.col("id") < 20_000, 0).otherwise(F.col("id"))
    df = spark.range(40_000).withColumns({"team": team, "day": F.lit(1)})
    numbered_df = SlicedWindow.over(df, ["team"], ["day", "id"]).measure(
        place=measures.position()
    )
    partition_sizes_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("place").alias("rows")
    )
    assert max(column(partition_sizes_df, "rows")) < 4_000


def test_small_groups_use_one_shuffle_and_no_join(spark):
    df = spark.range(5_000).withColumn("team", F.expr("id div 2"))
    plan = get_physical_plan(
        SlicedWindow.over(df, ["team"], ["id"]).measure(place=measures.position())
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_row_numbers_are_correct_with_thousands_of_slice_boundaries(spark, configure):
    configure({"spark.sql.shuffle.partitions": "5000"})
    sliced_window = SlicedWindow.over(spark.range(150_000), [], ["id"])
    assert len(sliced_window.cuts) > 10_000
    configure({"spark.sql.shuffle.partitions": "8"})
    numbered_df = sliced_window.measure(place=measures.position())
    assert numbered_df.filter(F.col("place") != F.col("id") + 1).isEmpty()
