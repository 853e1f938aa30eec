import pytest
from pyspark.sql import functions as F

from coverbook.operators import skew
from coverbook.operators.skew import (
    deduplicate_by_parent,
    salted_join,
    join_small_table,
)
from tests.support import (
    assert_same_rows,
    column,
    get_physical_plan,
    measure_rows_read,
    collect_tuples,
)

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def every_join_shuffles(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )


def make_skewed_rows(spark, hot_fields):
    """Build a skewed DataFrame in which every third row is ``named_struct(hot_fields)``."""
    row = F.expr(
        f"if(id % 3 = 0, named_struct({hot_fields}), named_struct('id', id, 'key', id % 1000))"
    )
    return spark.range(0, NUM_ROWS, 1, 32).select(F.inline(F.array(row)))


HOT_KEY_CASES = {
    "one parent": "'id', id, 'key', 7L",
    "no parent": "'id', id, 'key', cast(null as long)",
    "copies of one row": "'id', -1L, 'key', 7L",
}


def max_partition_rows(df):
    return max(column(df.groupBy(F.spark_partition_id()).count(), "count"))


@pytest.mark.parametrize("hot", HOT_KEY_CASES)
@pytest.mark.parametrize(
    ("how", "once_per"), [("inner", None), ("left", None), ("left", "id")]
)
def test_salted_join_matches_native_join_without_partition_skew(
    spark, hot, how, once_per
):
    df = make_skewed_rows(spark, HOT_KEY_CASES[hot])
    lookup_df = spark.range(900).select(
        F.col("id").cast("int").alias("key"), -F.col("id")
    )
    joined_df = salted_join(df, lookup_df, "key", how, once_per)
    expected_df = (df.distinct() if once_per else df).join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(collect_tuples(joined_df), collect_tuples(expected_df))
    assert max_partition_rows(joined_df) < NUM_ROWS / 6


@pytest.mark.parametrize("hot", HOT_KEY_CASES)
def test_salted_join_counts_duplicates_without_extra_sort(spark, hot):
    base_df = make_skewed_rows(spark, HOT_KEY_CASES[hot])
    df = base_df.union(base_df.filter("id % 5 = 0"))
    lookup_df = spark.range(900).toDF("key")
    joined_df = salted_join(df, lookup_df, "key", "left", once_per="id", counted=True)
    expected_df = df.groupBy("key", "id").count().join(lookup_df, "key", "left")
    assert_same_rows(
        collect_tuples(joined_df, "key", "id", skew.COPIES), collect_tuples(expected_df)
    )
    assert get_physical_plan(joined_df).count("Sort [") == 2
    assert max_partition_rows(joined_df) < NUM_ROWS / 6


def test_shared_key_sample_avoids_rescanning_for_hot_keys(spark):
    df = make_skewed_rows(spark, HOT_KEY_CASES["one parent"])
    lookup_df = spark.range(900).toDF("key")
    sample = skew.KeySample.of(df, "id", "key")

    def build_plans():
        salted_join(df, lookup_df, "key", like=sample)
        skew.find_orphans(df, lookup_df, "key", like=sample)
        skew.aggregate_by(df, ["id"], F.count("*"), like=sample)

    assert measure_rows_read(spark, build_plans) == 0
    assert (
        max_partition_rows(salted_join(df, lookup_df, "key", like=sample))
        < NUM_ROWS / 6
    )


def test_moderately_skewed_keys_are_replicated_less_than_hottest_key(spark):
    df = spark.range(NUM_ROWS).withColumn("key", F.expr("if(id % 2 = 0, 0, id % 200)"))
    hot_keys = skew._HotKeys.find(df, "key", "id")
    replicated_df = hot_keys.replicate(df.select("key").distinct(), F.col("key"))
    assert 300 < replicated_df.count() < 2 * 24 * skew.SHARES_PER_PARTITION


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(3), spark.range(3), "id", "full")


@pytest.mark.parametrize("hot", HOT_KEY_CASES)
def test_deduplicates_in_one_balanced_shuffle(spark, hot):
    df = make_skewed_rows(spark, HOT_KEY_CASES[hot])
    deduplicated_df = deduplicate_by_parent(df.union(df), "id", "key")
    assert_same_rows(collect_tuples(deduplicated_df), collect_tuples(df.distinct()))
    assert get_physical_plan(deduplicated_df).count("Exchange") == 1
    assert max_partition_rows(deduplicated_df) < NUM_ROWS / 6


@pytest.mark.parametrize(("width", "broadcast"), [(1, True), (1_000, False)])
def test_broadcasts_table_only_within_size_limit(spark, monkeypatch, width, broadcast):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 5_000)
    df = make_skewed_rows(spark, HOT_KEY_CASES["one parent"])
    lookup_df = spark.range(10).toDF("key").withColumn("text", F.lit("x" * width))
    joined_df = join_small_table(df, lookup_df, "key")
    assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast
    assert_same_rows(
        collect_tuples(joined_df, "id", "key"), collect_tuples(df.filter("key < 10"))
    )
