"""Compare customer clustering with a single-machine reference implementation of k-means."""

from collections import Counter

import numpy as np
import pytest

from tellermart import Mart, policy
from tellermart.models import queries, segmentation
from tellermart.operators import kmeans
from tellermart.sources.schemas import CUSTOMERS
from tests.support import rows
from tests.support.comparison import values


def load_customer_features(spark, data_dir):
    customers = Mart.open(spark, data_dir).deduplicated().customers
    pdf = segmentation.scale_features(customers).toPandas().sort_values("customer_id")
    return pdf, pdf[list(segmentation.SCALED_FEATURES)].to_numpy()


def compute_squared_distances(points, centroids):
    return np.square(points[:, None] - centroids[None]).sum(axis=2)


def run_lloyd_kmeans(points, centroids, max_iterations):
    for _ in range(max_iterations):
        labels = compute_squared_distances(points, centroids).argmin(axis=1)
        clusters = [points[labels == i] for i in range(len(centroids))]
        updated = np.array(
            [pts.mean(0) if len(pts) else old for pts, old in zip(clusters, centroids)]
        )
        if np.array_equal(updated, centroids):
            break
        centroids = updated
    return centroids


def find_best_inertia(points, k, n_init):
    rng = np.random.default_rng(0)
    fits = (
        run_lloyd_kmeans(points, rng.choice(points, k, replace=False), 100)
        for _ in range(n_init)
    )
    return min(
        compute_squared_distances(points, centroids).min(axis=1).sum()
        for centroids in fits
    )


def test_assignments_converge_with_near_optimal_inertia(spark, sample_dir):
    pdf, points = load_customer_features(spark, sample_dir)
    assignments = queries.customer_cluster_assignments(spark, sample_dir).toPandas()
    pdf = pdf.merge(assignments, validate="one_to_one")
    assert len(pdf) == len(assignments) == len(points)

    labels = pdf.cluster_id.to_numpy()
    sq_dists = compute_squared_distances(
        points, np.array([points[labels == i].mean(0) for i in range(4)])
    )
    assert np.mean(sq_dists.argmin(axis=1) == labels) >= 0.99
    assert sq_dists[np.arange(len(labels)), labels].sum() <= 1.01 * find_best_inertia(
        points, 4, 15
    )
    mean_credit_scores = pdf.groupby("cluster_label").credit_score.mean().sort_values()
    assert tuple(mean_credit_scores.index) == segmentation.CLUSTER_LABELS


def test_profiles_match_cluster_sizes_and_feature_means(spark, awkward_dir):
    pdf, _ = load_customer_features(spark, awkward_dir)
    pdf = pdf.merge(queries.customer_cluster_assignments(spark, awkward_dir).toPandas())
    profiles = queries.customer_cluster_profiles(spark, awkward_dir).collect()
    assert len(profiles) == 4
    for label, _, size, *means in profiles:
        members = pdf[pdf.cluster_label == label]
        assert size == len(members)
        assert means == pytest.approx(list(members[list(segmentation.FEATURES)].mean()))


def test_sweep_inertia_matches_reference_kmeans(spark, sample_dir):
    _, points = load_customer_features(spark, sample_dir)
    sweep = queries.customer_cluster_sweep(spark, sample_dir).collect()
    assert [(row.k, row.point_count) for row in sweep] == [
        (k, len(points)) for k in range(2, 9)
    ]
    for row in sweep:
        assert row.inertia == pytest.approx(
            find_best_inertia(points, row.k, 10), rel=0.02
        )


@pytest.mark.parametrize(
    ("query", "starts"),
    [
        (queries.customer_cluster_assignments, {4: 15}),
        (queries.customer_cluster_sweep, dict.fromkeys(range(2, 9), 10)),
    ],
)
def test_every_initialization_is_fitted_on_all_points(
    spark, sample_dir, monkeypatch, query, starts
):
    original_refine = kmeans.refine
    initial_centroids = []
    runs = []

    def refine_spy(points, centres, **options):
        initial_centroids.extend(centres)
        runs.extend(original_refine(points, centres, **options))
        return runs

    monkeypatch.setattr(kmeans, "refine", refine_spy)
    query(spark, sample_dir)
    _, points = load_customer_features(spark, sample_dir)
    assert Counter(len(run.centres) for run in runs) == starts
    assert {run.sizes.sum() for run in runs} == {len(points)}
    assert compute_squared_distances(points, np.vstack(initial_centroids)).min(
        axis=0
    ) == pytest.approx(0)


def test_over_relaxation_converges_faster_and_reaches_cluster_means(spark):
    points = np.random.default_rng(5).uniform(size=(400, 1))
    df = spark.createDataFrame(points.tolist(), "x double").coalesce(1)
    centroids = [np.array([[0.0], [0.02], [0.04], [0.06]])]
    [baseline], [relaxed] = (
        kmeans.refine(df, centroids, 6, stride=x)
        for x in (1, kmeans.OVER_RELAXATION_FACTOR)
    )
    assert relaxed.inertia < baseline.inertia
    [converged] = kmeans.refine(
        df, centroids, tolerance=0, stride=kmeans.OVER_RELAXATION_FACTOR
    )
    assert converged.centres == pytest.approx(converged.means)


def test_initial_centroids_are_independent_of_partitioning(spark):
    points = np.random.default_rng(3).normal(size=(500, 2))
    df = spark.createDataFrame(points.tolist(), "x double, y double")
    expected, actual = (
        kmeans.init_centroids(df.repartition(n), 3, 5, seed=1) for n in (1, 7)
    )
    assert np.array_equal(expected, actual) and len(np.unique(expected, axis=0)) == 5


def test_silhouette_score_matches_pairwise_computation(spark):
    points = np.vstack([np.random.default_rng(1).normal(size=(60, 2)), [[40.0, 40.0]]])
    df = spark.createDataFrame(points.tolist(), "x double, y double")
    clustering = kmeans.fit_best_clusterings(df, [3], starts=5, seed=1)[3]
    assert sorted(clustering.sizes)[0] == 1

    labels = compute_squared_distances(points, clustering.centres).argmin(axis=1)
    sq_dists = compute_squared_distances(points, points)
    scores = np.zeros(len(points))
    for i in np.flatnonzero(clustering.sizes[labels] > 1):
        intra_dist = sq_dists[i, labels == labels[i]].sum() / (
            clustering.sizes[labels[i]] - 1
        )
        inter_dist = min(
            sq_dists[i, labels == j].mean() for j in range(3) if j != labels[i]
        )
        scores[i] = (inter_dist - intra_dist) / max(inter_dist, intra_dist)
    assert kmeans.compute_silhouette_scores(df, [clustering]) == pytest.approx(
        [scores.mean()]
    )


def test_rare_outliers_form_a_separate_cluster(spark):
    points = np.random.default_rng(2).normal(size=(60_000, 2))
    points[:3, 0] += 2_000
    points = (points - points.mean(0)) / points.std(0)
    df = spark.createDataFrame(points.tolist(), "x double, y double")
    assert min(kmeans.fit_best_clusterings(df, [2], starts=10, seed=1)[2].sizes) == 3


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_refit_matches_20_lloyd_iterations_from_segment_means(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    pdf, points = load_customer_features(spark, data_dir)
    centroids = np.array(
        [points[pdf.customer_segment == name].mean(0) for name in policy.SEGMENTS]
    )
    expected = compute_squared_distances(
        points, run_lloyd_kmeans(points, centroids, 20)
    )

    refit = (
        queries.customer_cluster_refit(spark, data_dir)
        .toPandas()
        .sort_values("customer_id")
    )
    assert list(refit.cluster_id) == list(expected.argmin(axis=1))
    assert list(refit.distance) == pytest.approx(np.sqrt(expected.min(axis=1)))


def test_refit_preserves_segment_ids_and_breaks_ties_by_lowest_id(spark):
    customers = [
        rows.customer("a", customer_segment="Emerging Affluent"),
        rows.customer("b", customer_segment="Affluent"),
        rows.customer("c", customer_segment="High Net Worth", risk_tier=5),
    ]
    refit = segmentation.refit_segments(
        rows.make_dataframe(spark, CUSTOMERS, customers)
    )
    assert values(refit, "customer_id", "cluster_id") == {"a": 1, "b": 1, "c": 3}


def test_cluster_count_does_not_exceed_distinct_points(spark):
    records = [rows.customer(f"C{i}", risk_tier=i % 3) for i in range(9)]
    customers = rows.make_dataframe(spark, CUSTOMERS, records)
    assert segmentation.cluster_customers(customers, seed=1).isEmpty()
    sweep = segmentation.sweep_cluster_counts(customers, seed=1).collect()
    assert [row.k for row in sweep] == [2, 3]
    assert (sweep[1].inertia, sweep[1].silhouette) == pytest.approx((0, 1))


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_cluster_sweep,
        queries.customer_cluster_profiles,
        queries.customer_cluster_refit,
    ],
)
def test_empty_input_returns_no_clusters(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
