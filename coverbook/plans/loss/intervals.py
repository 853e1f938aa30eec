"""Bootstrap confidence intervals for each line's loss ratio. Duplicate rows are counted once.

Resampling individual policies would expand the table by a factor of thousands. Instead, policies
are randomly assigned to a fixed number of buckets, and the bucket totals are resampled with Poisson
weights; see Chamandy et al., "Estimating Uncertainty for Massive Data Streams" (2012). This covers
every policy in a single pass, and the resampling cost does not grow with the size of the book.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import percentage, total
from coverbook.functions.draws import DEFAULT_SEED, KeyedRandom
from coverbook.functions.predicates import is_active, is_paid, known
from coverbook.plans import links

BUCKETS_PER_LINE = 4_096
BOOTSTRAP_RESAMPLES = 2_000
MIN_PRICED_POLICIES = 30
INTERVAL_QUANTILES = (0.025, 0.975)

_LINE_COLUMNS = ("ramo", "total_apolices", "sinistralidade_pct")


def _bucket_totals(policies: DataFrame, claims: DataFrame, seed: int) -> DataFrame:
    """Aggregate premium and loss per bucket for lines with enough priced policies to resample."""
    premium = F.when(is_active(), F.col("premio_anual")).alias("premium")
    bucket = KeyedRandom(seed, ("apolice_id",)).integer("bucket", 1, BUCKETS_PER_LINE)
    line_window = Window.partitionBy("ramo")
    line_premium = F.sum("premium").over(line_window)
    return (
        links.deduplicate_policies(policies.filter(known("ramo")), "ramo", premium)
        .join(links.claim_totals(claims.filter(is_paid())), "apolice_id", "left")
        .groupBy("ramo", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("policies"),
            F.count_if(F.col("premium") > 0).alias("priced"),
            total("premium").alias("premium"),
            total("total_pago").alias("loss"),
        )
        .withColumns(
            {
                "total_apolices": F.sum("policies").over(line_window),
                "sinistralidade_pct": percentage(
                    F.sum("loss").over(line_window), line_premium
                ),
                "usable": (F.sum("priced").over(line_window) >= MIN_PRICED_POLICIES)
                & (line_premium > 0),
            }
        )
        .filter("usable")
    )


def loss_ratio_intervals(
    policies: DataFrame, claims: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each line's loss ratio with a 95% bootstrap interval, deterministic for each seed."""
    # Summing whole cents as doubles is exact, order-independent and much faster than decimals.
    amounts_in_cents = {
        name: (F.col(name) * 100).cast("double") for name in ("premium", "loss")
    }
    weight = F.col("weight")
    resampled_ratio = percentage(
        F.sum(weight * F.col("loss")), F.sum(weight * F.col("premium"))
    )
    lower, upper = INTERVAL_QUANTILES
    return (
        _bucket_totals(policies, claims, seed)
        .withColumns(amounts_in_cents)
        # Repartition before the explode so the small input is not coalesced into a single task.
        .repartition(
            policies.sparkSession.sparkContext.defaultParallelism, "ramo", "bucket"
        )
        .withColumn(
            "resample", F.explode(F.sequence(F.lit(1), F.lit(BOOTSTRAP_RESAMPLES)))
        )
        .withColumn(
            "weight", KeyedRandom(seed, ("bucket", "resample")).resample_count("weight")
        )
        .groupBy(*_LINE_COLUMNS, "resample")
        .agg(resampled_ratio.alias("ratio"))
        .groupBy(*_LINE_COLUMNS)
        .agg(
            F.percentile("ratio", lower).alias("limite_inferior"),
            F.percentile("ratio", upper).alias("limite_superior"),
        )
    )
