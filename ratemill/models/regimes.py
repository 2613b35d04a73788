"""Cluster sources by USD exchange rate regime: pegged, managed or floating."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    avg,
    col,
    collect_list,
    hypot,
    inline,
    lit,
    log,
    size,
    struct,
    transform,
)

from ratemill.functions.numbers import array_median
from ratemill.jobs import job
from ratemill.operators.quotes import get_positive_rates, with_ratio_to_previous
from ratemill.sources.landing import LandingZone
from ratemill.sources.store import Store
from ratemill.vocabulary import SERIES_KEYS, USD
from ratemill.workspace import stage

_FEATURE_COLUMNS = ("still_share", "typical_move")

# K-means has converged once no centroid moves further than this.
CONVERGENCE_TOLERANCE = 1e-6


@job
def rate_regime_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clusters: int = 4,
    min_moves: int = 20,
) -> DataFrame:
    """Cluster sources by the fraction of days their USD rate is unchanged and its median absolute move in percent.

    Clusters are numbered in order of increasing volatility, and their centroids are saved.
    """
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    rates = get_positive_rates(
        landing.quotes.filter(col("currency") == USD), landing.specs
    )
    moves = (
        with_ratio_to_previous(rates)
        .groupBy(*SERIES_KEYS)
        .agg(collect_list(F.abs(log("ratio"))).alias("moves"))
    )
    n_moves = size("moves")
    unchanged_fraction = ((n_moves - size(array_remove("moves", 0.0))) / n_moves).alias(
        "still_share"
    )
    median_move_pct = (100 * array_median("moves")).alias("typical_move")
    points = stage(
        moves.filter(n_moves >= min_moves).select(
            "source", unchanged_fraction, median_move_pct
        )
    )

    sorted_centroids = sorted(
        _fit_centroids(points, clusters),
        key=lambda centroid: (centroid[1], -centroid[0]),
    )
    centroid_structs = (
        struct(*map(lit, (cluster, *centroid)))
        for cluster, centroid in enumerate(sorted_centroids)
    )
    centroids = array(*centroid_structs).cast(
        "array<struct<cluster: int, centre_share: double, centre_move: double>>"
    )
    store.save(
        "regime_centres", spark.range(1, numPartitions=1).select(inline(centroids))
    )

    def with_distance(centroid: Column) -> Column:
        deltas = centroid["centre_share"] - col("still_share"), centroid[
            "centre_move"
        ] - col("typical_move")
        return struct(hypot(*deltas).alias("distance"), centroid.alias("centre"))

    nearest = array_min(transform(centroids, with_distance))["centre"]
    return points.withColumn("nearest", nearest).select(
        "source", *_FEATURE_COLUMNS, "nearest.*"
    )


def _fit_centroids(points: DataFrame, clusters: int) -> list[tuple[float, float]]:
    """Fit centroids of non-empty clusters. Returns fewer than `clusters` only if there are too few distinct points."""
    distinct_points = points.select(*_FEATURE_COLUMNS).distinct().take(clusters + 1)
    if len(distinct_points) <= clusters:
        return [tuple(point) for point in distinct_points]
    vectors = points.select(array_to_vector(array(*_FEATURE_COLUMNS)).alias("features"))
    initial_centroids = (
        KMeans(k=clusters, tol=CONVERGENCE_TOLERANCE, maxIter=300, seed=1)
        .fit(vectors)
        .clusterCenters()
    )
    return refine_centroids(
        points, [tuple(centroid.tolist()) for centroid in initial_centroids], clusters
    )


def refine_centroids(
    points: DataFrame, centroids: list[tuple], clusters: int
) -> list[tuple]:
    """Run Lloyd's algorithm until `clusters` non-empty clusters converge. Requires at least that many distinct points.

    An empty cluster is reinitialised at the point farthest from its assigned centroid. Every iteration reduces the
    sum of squared distances, so the loop terminates.
    """
    while True:
        deltas = (
            [col(feature) - value for feature, value in zip(_FEATURE_COLUMNS, centroid)]
            for centroid in centroids
        )
        distances = (
            struct(hypot(*delta).alias("distance"), lit(n).alias("n"))
            for n, delta in enumerate(deltas)
        )
        by_cluster = points.withColumn("nearest", array_min(array(*distances))).groupBy(
            "nearest.n"
        )
        cluster_stats = by_cluster.agg(
            array(*map(avg, _FEATURE_COLUMNS)),
            F.max(array("nearest.distance", *_FEATURE_COLUMNS)),
        ).collect()
        if len(cluster_stats) == clusters and all(
            math.dist(centroids[n], mean) <= CONVERGENCE_TOLERANCE
            for n, mean, _ in cluster_stats
        ):
            return centroids
        centroids = [tuple(mean) for _, mean, _ in sorted(cluster_stats)]
        if len(centroids) < clusters:
            centroids.append(tuple(max(farthest for *_, farthest in cluster_stats)[1:]))
