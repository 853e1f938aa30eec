from pyspark.sql import functions as F

from coverbook.operators.top import with_row_number
from tests.support import assert_same_rows, collect_tuples


def test_row_numbers_follow_sort_order_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    numbered_df = with_row_number(spark.range(1_000).orderBy(F.desc("id")), "place")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        collect_tuples(numbered_df), [(1_000 - i, i) for i in range(1_000)]
    )
