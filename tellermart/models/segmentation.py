"""Behavioural customer segmentation with k-means."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.cleaning.impute import impute_unrounded
from tellermart.operators import kmeans
from tellermart.sources.scratch import materialize

FEATURES = (
    "credit_score",
    "annual_income",
    "num_products",
    "risk_tier",
    "is_digital_customer",
)
SCALED_FEATURES = tuple(f"z_{name}" for name in FEATURES)

# Business labels for the four clusters, in ascending order of mean credit score.
CLUSTER_LABELS = (
    "High Risk / Low Engagement",
    "Developing / Building Credit",
    "Stable Core Customer",
    "Premium / Multi-Product",
)
CLUSTER_STARTS = 15
SWEEP_KS = tuple(range(2, 9))
SWEEP_STARTS = 10
REFIT_ITERATIONS = 20


def scale_features(customers: DataFrame) -> DataFrame:
    """Impute features, drop customers that still have nulls, and add each feature's z-score."""
    points = impute_unrounded(customers).select(
        "customer_id", "customer_segment", *FEATURES
    )
    points = points.dropna(subset=FEATURES)

    def feature_stats(name: str) -> Column:
        # Floating-point error can give a constant column a slightly positive standard deviation.
        stddev = F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        return F.struct(F.avg(name).alias("mean"), stddev.alias("deviation")).alias(
            name
        )

    def z_score(name: str) -> Column:
        stats = F.col("moments")[name]
        return F.coalesce(
            F.try_divide(F.col(name) - stats.mean, stats.deviation), F.lit(0.0)
        )

    return (
        points.withColumn(
            "moments", points.agg(F.struct(*map(feature_stats, FEATURES))).scalar()
        )
        .withColumns(
            {scaled: z_score(name) for scaled, name in zip(SCALED_FEATURES, FEATURES)}
        )
        .drop("moments")
    )


def sweep_cluster_counts(
    customers: DataFrame,
    seed: int,
    k_values: Iterable[int] = SWEEP_KS,
    starts: int = SWEEP_STARTS,
) -> DataFrame:
    """Return the inertia and silhouette score of the best clustering for each k."""
    points = materialize(scale_features(customers).select(*SCALED_FEATURES))
    best_by_k = kmeans.fit_best_clusterings(points, k_values, starts, seed)
    silhouettes = kmeans.compute_silhouette_scores(points, list(best_by_k.values()))
    return customers.sparkSession.createDataFrame(
        [
            (k, int(clustering.sizes.sum()), clustering.inertia, silhouette)
            for (k, clustering), silhouette in zip(best_by_k.items(), silhouettes)
        ],
        "k int, point_count bigint, inertia double, silhouette double",
    )


def cluster_customers(
    customers: DataFrame, seed: int, starts: int = CLUSTER_STARTS
) -> DataFrame:
    """Assign each customer from :func:`scale_features` to one of four clusters.

    Clusters are numbered by ascending mean credit score. The result is empty if there are fewer
    than four distinct feature vectors.
    """
    k = len(CLUSTER_LABELS)
    points = materialize(scale_features(customers))
    best = kmeans.fit_best_clusterings(
        points.select(*SCALED_FEATURES), [k], starts, seed
    ).get(k)
    centres = {}
    if best is not None:
        score_order = np.argsort(
            best.means[:, FEATURES.index("credit_score")], kind="stable"
        )
        centres = dict(enumerate(best.centres[score_order]))
    label = F.lit(list(CLUSTER_LABELS))[F.col("cluster_id")]
    return _with_nearest_cluster(points, centres).withColumn("cluster_label", label)


def cluster_assignments(clustered: DataFrame) -> DataFrame:
    """Select each customer's cluster from the output of :func:`cluster_customers`."""
    return clustered.select("customer_id", "cluster_id", "cluster_label")


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Compute cluster sizes and feature means from the output of :func:`cluster_customers`."""
    return clustered.groupBy("cluster_label", "cluster_id").agg(
        F.count("*").alias("customer_count"),
        F.avg("credit_score").alias("avg_credit_score"),
        F.avg("annual_income").alias("avg_income"),
        F.avg("num_products").alias("avg_products"),
        F.avg("risk_tier").alias("avg_risk_tier"),
        F.avg("is_digital_customer").alias("digital_pct"),
    )


def refit_segments(
    customers: DataFrame, max_iterations: int = REFIT_ITERATIONS
) -> DataFrame:
    """Run k-means deterministically, initialized from the means of the four business segments."""
    points = materialize(scale_features(customers))
    segment_means = (
        points.where(F.col("customer_segment").isin(*policy.SEGMENTS))
        .groupBy("customer_segment")
        .avg(*SCALED_FEATURES)
        .collect()
    )
    centres = dict(
        sorted((policy.SEGMENTS.index(name), mean) for name, *mean in segment_means)
    )
    if centres:
        initial_centres = np.array(list(centres.values()))
        [run] = kmeans.refine(
            points.select(*SCALED_FEATURES),
            [initial_centres],
            max_iterations,
            tolerance=0,
        )
        centres = dict(zip(centres, run.means))
    return _with_nearest_cluster(points, centres).select(
        "customer_id", "cluster_id", "distance"
    )


def _with_nearest_cluster(
    points: DataFrame, centres: dict[int, np.ndarray]
) -> DataFrame:
    """Add the nearest centre's ``cluster_id`` and ``distance``.

    Returns an empty DataFrame if there are no centres.
    """
    if not centres:
        return _with_nearest_cluster(
            points.limit(0), {0: np.zeros(len(SCALED_FEATURES))}
        )
    return points.withColumn(
        "nearest", kmeans.nearest_centroid(SCALED_FEATURES, centres.items())
    ).select(
        *points.columns,
        "nearest.cluster_id",
        F.sqrt("nearest.squared_distance").alias("distance"),
    )
