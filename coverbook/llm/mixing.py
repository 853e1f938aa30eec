"""Mix sources to target weights with a proportionate-fair schedule.

Each source is shuffled and split into blocks. For weight w, block j (zero-based) is released at
slot floor(j / w) and due before slot ceil((j + 1) / w). Every slot goes to the released block with
the earliest deadline, so after any t slots a source's block count differs from w t by less than one
(Baruah et al., "Proportionate Progress", 1996).

Sources, weights and blocks all stay in DataFrames, so there can be any number of them;
``scheduling`` assigns the slots. Only built-in Spark functions are used.
"""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.llm.scheduling import schedule_earliest_deadline_first, integer_divide
from coverbook.operators import measures
from coverbook.operators.skew import SmallTable
from coverbook.operators.sliced_window import SlicedWindow
from coverbook.sources.scratch import staged

Weights = Mapping[str | None, float] | DataFrame

BLOCK_DOCUMENTS = 4

_DECIMAL_PRECISION = 38
_INTEGER_DECIMAL_TYPE = f"decimal({_DECIMAL_PRECISION},0)"
_WEIGHT_OVERFLOW_MESSAGE = (
    "The weights are too far apart for their slots to be numbered."
)


def compute_damped_weights(
    documents: DataFrame, block_size: int = BLOCK_DOCUMENTS
) -> DataFrame:
    """Compute a ``weight`` per ``source`` that keeps small ones in full and downsamples large ones.

    Weights are block counts. A source above the mean size is weighted by the geometric mean of its
    own size and the mean size. A null source is treated like any other source.
    """
    block_count = F.ceil(F.count("*") / block_size).alias("blocks")
    source_sizes = staged(documents.groupBy("source").agg(block_count))
    (mean_blocks,) = source_sizes.agg(F.avg("blocks")).first()
    damped = F.floor(F.sqrt(F.col("blocks") * F.lit(mean_blocks)))
    return source_sizes.select("source", F.least("blocks", damped).alias("weight"))


def _to_integer_ratio(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers with exactly the same ratio as the weights."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    divisor = math.gcd(*(weight.numerator for weight in exact_weights)) or 1
    integer_weights = [int(weight * scale / divisor) for weight in exact_weights]
    if sum(integer_weights) >= 10**_DECIMAL_PRECISION:
        raise ValueError(_WEIGHT_OVERFLOW_MESSAGE)
    return integer_weights


def _build_weight_lookup(spark: SparkSession, weights: Weights) -> SmallTable:
    """Build and validate a lookup table from source ``name`` to integer weight (``parts``)."""
    if not isinstance(weights, DataFrame):
        weight_rows = zip(
            weights, map(Decimal, _to_integer_ratio(list(weights.values())))
        )
        weights = spark.createDataFrame(
            list(weight_rows), f"source string, weight {_INTEGER_DECIMAL_TYPE}"
        )
    lookup = SmallTable.of(weights.select("source", "weight").toDF("name", "parts"))
    parts = F.col("parts")
    is_invalid = (F.count("*") > 1) | F.bool_or((parts < 0) | (parts % 1 != 0))
    if (
        not lookup.rows.groupBy("name")
        .agg(is_invalid.alias("wrong"))
        .filter("wrong")
        .isEmpty()
    ):
        raise ValueError(
            "Give one weight per source, none negative, and in a table whole numbers."
        )
    return lookup


def _assign_streams(documents: DataFrame, lookup: SmallTable, seed: int) -> DataFrame:
    """Tag each ``row`` with a random sort key (``draw``), a ``stream`` and its ``parts``, if any."""
    name = F.col("name")
    parts = F.col("parts").cast(_INTEGER_DECIMAL_TYPE)
    (default_parts,) = lookup.rows.filter(name.isNull()).agg(F.max(parts)).first()
    rows = documents.select(
        F.struct("*").alias("row"),
        "source",
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    weights = F.broadcast(lookup.rows) if lookup.fits else lookup.rows
    # A struct makes the stream a null-safe join key, and sorts the unnamed stream last.
    stream = F.struct(name.isNull().alias("unnamed"), name)
    return rows.join(weights, F.col("source") == name, "left").select(
        "row",
        "draw",
        stream.alias("stream"),
        F.coalesce(parts, F.lit(default_parts)).alias("parts"),
    )


def _schedule_blocks(blocks: DataFrame) -> DataFrame:
    """Schedule the blocks, plus a ``lacking`` sentinel that marks when each stream is exhausted."""
    block, parts = F.col("block"), F.col("parts")
    sentinels = blocks.groupBy("stream", "parts").agg((F.max(block) + 1).alias("block"))
    stats = sentinels.agg(
        F.sum(parts), F.max(block), F.max((block + 1) / parts.cast("double"))
    )
    total_parts, max_blocks, max_periods = (value or 0 for value in stats.first())
    if (max_blocks + 2) * int(
        total_parts
    ) >= 10**_DECIMAL_PRECISION or max_periods * int(total_parts) >= 2**62:
        raise ValueError(_WEIGHT_OVERFLOW_MESSAGE)

    period = F.lit(total_parts).cast(_INTEGER_DECIMAL_TYPE)
    jobs = blocks.withColumn("lacking", F.lit(False)).unionByName(
        sentinels.withColumn("lacking", F.lit(True))
    )
    jobs_with_deadlines = jobs.select(
        "stream",
        "block",
        "lacking",
        (parts.cast("double") / float(total_parts or 1)).alias("weight"),
        integer_divide(block * period, parts).alias("release"),
        integer_divide((block + 1) * period + parts - 1, parts).alias("deadline"),
    )
    return schedule_earliest_deadline_first(staged(jobs_with_deadlines), ["stream"])


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``weight``, ``block``, ``release``, ``deadline``, ``slot`` and ``in_mix``.

    ``weights`` holds relative weights by ``source``, as a mapping or a DataFrame with an integer
    ``weight``. Unlisted sources and the null source share the weight keyed by None. Each block has
    ``block_size`` documents, except possibly a source's last. The mix is the contiguous range of
    slots before the first one assigned to an exhausted source; later blocks still get a slot
    between release and deadline but are not ``in_mix``. The output ``weight`` is the source's
    share. Ratios are never rounded; any that would overflow the slot numbers raise ``ValueError``.

    Rows without a positive weight get nulls and are not in the mix, and the weights of absent
    sources are ignored. Deadline ties are broken by source name, nulls last. Texts are not read.
    Duplicate rows and null ids are treated like any other row. Existing columns with the same
    names are replaced.
    """
    if block_size < 1:
        raise ValueError("Give a positive block size.")
    rows = _assign_streams(
        documents, _build_weight_lookup(documents.sparkSession, weights), seed
    )
    ranked = SlicedWindow.over(rows, ["stream"], ["draw"]).measure(
        position=measures.position()
    )
    row_index = F.col("position") - 1
    has_weight = F.col("parts") > 0
    with_blocks = ranked.withColumn("block", integer_divide(row_index, block_size))
    block_starts = with_blocks.filter(has_weight & (row_index % block_size == 0))
    schedule = staged(
        _schedule_blocks(staged(block_starts.select("stream", "parts", "block")))
    )
    (end_slot,) = schedule.filter("lacking").agg(F.min("slot")).first()

    new_columns = {
        "weight": F.col("weight"),
        "block": F.when(has_weight, F.col("block")),
        "release": F.col("release"),
        "deadline": F.col("deadline"),
        "slot": F.col("slot"),
        "in_mix": F.coalesce(F.col("slot") < F.lit(end_slot), F.lit(False)),
    }
    # The schedule grows with the corpus, so it is not broadcast. A shuffle hash join avoids a sort.
    return with_blocks.join(
        schedule.hint("shuffle_hash"), ["stream", "block"], "left"
    ).select(
        *(
            F.col("row")[name].alias(name)
            for name in documents.drop(*new_columns).columns
        ),
        *(value.alias(name) for name, value in new_columns.items()),
    )
