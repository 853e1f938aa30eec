"""Customer segmentation by risk score, lifetime value, claim count and default rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import zero_if_null, ratio
from coverbook.functions.draws import DEFAULT_SEED
from coverbook.functions.predicates import known
from coverbook.operators.width import Width
from coverbook.plans.risk.scoring import customer_activity
from coverbook.sources.scratch import checkpoint

MAX_ITERATIONS = 1_000
# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.002


def _standardize_features(rows: DataFrame, features: list[Column]) -> Column | None:
    """Return a feature vector scaled to mean 0 and variance 1, or None if there are no rows."""
    moments = rows.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    if moments[0][0] is None:
        return None
    scaled = (
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    )
    return array_to_vector(F.array(*scaled))


def customer_clusters(
    customers: DataFrame,
    policies: DataFrame,
    claims: DataFrame,
    payments: DataFrame,
    num_clusters: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster risk-scored customers with k-means, numbering clusters by descending lifetime value.

    Lifetime value and claim count are long-tailed, so they are log-transformed to prevent a few
    very large customers from forming their own cluster.
    """
    scored_customers = customers.filter(known("score_risco"))
    activity = customer_activity(scored_customers, policies, claims, payments)
    # Initial centroids are sampled by row position, which must not depend on upstream shuffles.
    if Width.of(scored_customers, policies).tasks:
        activity = activity.repartition("cliente_id")
    profiles = checkpoint(
        activity.sortWithinPartitions("cliente_id").select(
            "cliente_id",
            "score_risco",
            F.greatest("ltv", F.lit(0)).alias("ltv"),
            "qtd_sinistros",
            zero_if_null(ratio("pgtos_inadimplentes", "total_pagamentos")).alias(
                "taxa_inadimplencia"
            ),
        )
    )
    log_features = [F.log1p("ltv"), F.log1p("qtd_sinistros")]
    bounded_features = [F.col("score_risco"), F.col("taxa_inadimplencia")]
    feature_vector = _standardize_features(profiles, log_features + bounded_features)
    if feature_vector is None:
        return profiles.withColumn("grupo", F.lit(None).cast("long"))

    dataset = profiles.withColumn("features", feature_vector)
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
    )
    model = kmeans.fit(dataset)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The groups have not settled after {MAX_ITERATIONS} iterations."
        )
    centroids = model.clusterCenters()
    clusters_by_ltv = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][0]
    )
    cluster_rank = F.array_position(F.lit(clusters_by_ltv), F.col("prediction"))
    return model.transform(dataset).select(
        *profiles.columns, cluster_rank.alias("grupo")
    )
