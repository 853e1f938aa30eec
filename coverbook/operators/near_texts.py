"""Find all texts at edit distance 1 without pairwise comparison.

Two texts are one insertion, deletion or substitution apart exactly when they match a common pattern
with one wildcard, such as ``mar?ia`` for ``maria`` and ``marcia``. Grouping by pattern therefore
finds every match, and a group has at most one text per letter of the alphabet, plus one.

Generating every pattern of every text would take space quadratic in text length, so each text is
first split into a few windows. Texts at edit distance 1 are identical outside one window, so
patterns are only generated for windows whose context (prefix and suffix) another text shares.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import integer_divide
from coverbook.operators.skew import salted_join
from coverbook.sources.scratch import staged


def single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges from ``node`` to ``lower`` that connect texts at edit distance 1 within a block.

    ``texts`` has the columns ``node``, ``block`` and ``text``, and texts must be unique per block.
    Texts that are all one edit from each other are connected to the minimum node among them.
    """
    windows = staged(_text_windows(texts))
    shared = (
        windows.groupBy("surroundings").count().filter(F.col("count") > 1).drop("count")
    )
    groups = (
        _wildcard_patterns(salted_join(windows, shared, "surroundings"))
        .groupBy("surroundings", "before", "after")
        .agg(F.collect_list("node").alias("nodes"))
    )
    edges = groups.select(
        F.explode("nodes").alias("node"), F.array_min("nodes").alias("lower")
    )
    return edges.filter(F.col("node") != F.col("lower"))


def _text_windows(texts: DataFrame) -> DataFrame:
    """Split each text into windows, each with a hash of the block, length, prefix and suffix.

    Window boundaries depend on the length of the shorter text in a pair, so every text is split
    twice: by its own length, and as the longer text, whose window has one extra character.
    """
    text = F.col("text")
    base = F.col("base")
    index = F.col("index")
    count = F.col("count")
    length = F.length(text)
    prefix_len = integer_divide(index * base, count)
    suffix_len = base - integer_divide((index + 1) * base, count)
    context = F.struct(
        "block", base, F.left(text, prefix_len), F.right(text, suffix_len)
    )
    return (
        texts.withColumn(
            "base", F.explode(F.sequence(F.greatest(length - 1, F.lit(0)), length))
        )
        # The cube root balances the cost of hashing contexts against that of generating patterns.
        .withColumn("count", F.greatest(F.ceil(F.cbrt(base)), F.lit(1)))
        .withColumn("index", F.explode(F.sequence(F.lit(0), count - 1)))
        .select(
            "node",
            F.unhex(F.sha1(F.to_json(context))).alias("surroundings"),
            F.substr(text, prefix_len + 1, length - prefix_len - suffix_len).alias(
                "inside"
            ),
            (length > base).alias("longer"),
        )
    )


def _wildcard_patterns(windows: DataFrame) -> DataFrame:
    """Return the text before and after each possible substitution or insertion wildcard."""
    window_text = F.col("inside")
    offset = F.col("place")
    width = F.col("width")
    widths = F.when(F.col("longer"), F.lit([1])).otherwise(F.lit([0, 1]))
    return (
        windows.withColumn("width", F.explode(widths))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.length(window_text))))
        .filter(offset + width <= F.length(window_text))
        .select(
            "node",
            "surroundings",
            F.left(window_text, offset).alias("before"),
            F.substr(window_text, offset + width + 1).alias("after"),
        )
    )
