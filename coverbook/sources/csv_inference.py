"""Schema inference for archived CSV files that have no declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.functions import csv_syntax
from coverbook.functions.predicates import known

# Ordered from the narrowest type to the widest. Values that match none fall back to string.
_TYPE_PATTERNS = {
    "bigint": csv_syntax.INTEGER,
    "double": csv_syntax.NUMBER,
    "date": csv_syntax.DATE,
}


def _infer_cell_types(lines: DataFrame) -> DataFrame:
    """Return one row per field of each correctly quoted line, with its narrowest matching type."""
    value, line = F.col("value"), F.col("texto")
    type_matches = (
        F.when(csv_syntax.matches_fully(value, pattern), name)
        for name, pattern in _TYPE_PATTERNS.items()
    )
    return (
        lines.filter(csv_syntax.is_well_quoted(line))
        .select("arquivo", csv_syntax.fields(line).alias("fields"))
        .withColumn("width", F.size("fields"))
        .select(
            "arquivo", "width", F.posexplode_outer("fields").alias("index", "value")
        )
        .withColumn(
            "kind", F.when(value != "", F.coalesce(*type_matches, F.lit("string")))
        )
    )


def infer_file_schemas(archive: DataFrame) -> DataFrame:
    """Return each file's columns with their narrowest common type and non-empty value count.

    Every line is scanned, so one bad value widens its column's type, which reveals files that
    would load differently. Lines with malformed quotes or the wrong field count are skipped.
    """
    column_keys = ["arquivo", "width", "index"]
    cell_type = F.col("kind")
    first_lines = archive.groupBy("arquivo").agg(
        F.min_by("texto", F.struct("numero", "linha_id")).alias("texto")
    )
    # Count all lines, then subtract the header fields. This avoids joining lines to their
    # headers, however large a file is.
    headers = _infer_cell_types(first_lines.filter(F.col("texto") != "")).withColumn(
        "count", F.lit(-1)
    )
    observed_types = F.collect_set(F.when(F.col("count") > 0, cell_type))
    inferred_type = (
        F.when(F.size(observed_types) == 1, F.array_min(observed_types))
        .when(F.sort_array(observed_types) == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        _infer_cell_types(archive)
        .groupBy(*column_keys, cell_type)
        .count()
        .unionByName(headers, allowMissingColumns=True)
        .groupBy(*column_keys, cell_type)
        .agg(F.sum("count").alias("count"), F.max("value").alias("name"))
        .groupBy(*column_keys)
        .agg(
            F.max("name").alias("coluna"),
            inferred_type.alias("tipo"),
            F.sum(F.when(cell_type.isNotNull(), F.col("count")).otherwise(0)).alias(
                "valores"
            ),
        )
        .filter(known("coluna"))
        .withColumn("posicao", F.col("index").cast("long") + 1)
        .select("arquivo", "posicao", "coluna", "tipo", "valores")
    )
