"""Clustering of rows by key hash, written in small Parquet pages.

Parquet's min/max statistics then let a lookup of a few keys skip nearly all of a large table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverbook.sources import files

BUCKET_COLUMN = "_bucket"
NUM_BUCKETS = 2**14
ROWS_PER_PAGE = 1000

# Filtering on more buckets than this would skip almost no pages.
MAX_FILTER_BUCKETS = NUM_BUCKETS // 8


def _bucket(keys: Sequence[str], table_schema: StructType) -> Column:
    # Cast to the stored types, since equal numbers of different widths hash differently.
    typed_keys = (F.col(key).cast(table_schema[key].dataType) for key in keys)
    return F.pmod(F.xxhash64(*typed_keys), F.lit(NUM_BUCKETS)).cast("int")


def write_clustered(
    df: DataFrame, keys: Sequence[str], folder: str, name: str
) -> DataFrame:
    """Write a table with ``BUCKET_COLUMN`` added and each file sorted by it."""
    sorted_df = df.withColumn(
        BUCKET_COLUMN, _bucket(keys, df.schema)
    ).sortWithinPartitions(BUCKET_COLUMN)
    write_options = {"parquet.page.row.count.limit": ROWS_PER_PAGE}
    return files.write_table(sorted_df, folder, name, **write_options)


def build_pruning_filter(
    lookup_df: DataFrame, keys: Sequence[str], table_schema: StructType
) -> Column:
    """Build a data-skipping filter for the keys in ``lookup_df``. Other keys may also pass it."""
    (buckets,) = lookup_df.agg(F.collect_set(_bucket(keys, table_schema))).first()
    if not 0 < len(buckets) <= MAX_FILTER_BUCKETS:
        return F.lit(bool(buckets))
    return F.expr(f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets))})")
