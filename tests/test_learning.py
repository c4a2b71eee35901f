"""Check the ML queries against reference NumPy implementations on features computed by DuckDB."""

import numpy as np
import pytest

from tests.compare import assert_rows, fetch_sql_rows
from tests.datasets import event, make_df, write_dataset
from tests.plain_kmeans import best_cost, run_lloyd, squared_distances, z_scores
from tillhouse.analytics.activity_clusters import (
    elbow_curve,
    mark_elbow,
    suggest_cluster_count,
)
from tillhouse.analytics.customers import sample_users
from tillhouse.analytics.segment_quality import ALL_CUSTOMERS, segment_stability
from tillhouse.errors import TillhouseError
from tillhouse.learning.kmeans import find_best_clusterings
from tillhouse.learning.model import ClusterModel
from tillhouse.learning.points import cached_points
from tillhouse.learning.scaling import Scaler
from tillhouse.learning.seeding import sample_initial_centres
from tillhouse.queries import clustering, segments
from tillhouse.queries import common_sql as sql
from tillhouse.queries.inputs import ShopDataset
from tillhouse.settings import SEGMENT_NAMES, FIXED_CENTROIDS

ACTIVITY_SQL = f"""
WITH {sql.DEDUPED_EVENTS}
SELECT user_id, count(*), {sql.PURCHASES}, {sql.SPEND} AS spent FROM clean
WHERE user_id IS NOT NULL GROUP BY user_id HAVING spent IS NOT NULL ORDER BY user_id
"""
RFM_SQL = f"WITH {sql.RFM} FROM rfm ORDER BY user_id"
LATER_RFM_SQL = f"WITH {sql.RECLUSTERED} FROM later_rfm ORDER BY user_id"
RFM_SCHEMA = "user_id bigint, recency_days double, frequency double, monetary double"
ACTIVITY_SCHEMA = "visit_count double, purchase_count double, total_spent double"
COST_MARGIN = 1.05


def to_feature_matrix(rows):
    """Return the three feature columns after the user ID as a NumPy array."""
    return np.array([row[1:4] for row in rows], dtype=float)


def cluster_means(points, labels):
    return np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(labels.max() + 1)]
    )


def principal_axes(points):
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    signs = np.sign(axes[range(3), np.abs(axes).argmax(axis=1)])
    return (axes * signs[:, None])[:2], (
        singular_values**2 / (singular_values**2).sum()
    )[:2]


def assert_good_clustering(actual, features, k):
    assert [row[:4] for row in actual] == features
    points = z_scores(to_feature_matrix(features))
    labels = np.array([row.cluster for row in actual])
    means = cluster_means(points, labels)
    assert len(means) == k and means.tolist() == sorted(means.tolist())
    assert ((points - means[labels]) ** 2).sum() <= COST_MARGIN * best_cost(points, k)
    assert (squared_distances(points, means).argmin(axis=1) == labels).all()


def test_elbow_curve_cost_is_close_to_best_of_ten_reference_runs(spark, data_dir):
    points = z_scores(to_feature_matrix(fetch_sql_rows(ACTIVITY_SQL, data_dir)))
    curve = sorted(clustering.suggest_cluster_count(spark, data_dir).collect())
    assert [(row.k, row.users) for row in curve] == [
        (k, len(points)) for k in range(2, 11)
    ]
    assert sum(row.suggested for row in curve) == 1
    for row in curve:
        assert 0.8 <= row.cost / best_cost(points, row.k) <= COST_MARGIN


def test_mark_elbow_selects_sharpest_bend(spark):
    curve = make_df(
        spark, [(2, 110), (3, 60), (4, 20), (5, 15), (6, 10)], "k int, cost double"
    )
    assert_rows(mark_elbow(curve).filter("suggested").select("k", "bend"), [(4, 0.4)])


def test_activity_clusters_and_pca_projection_match_reference(spark, data_dir):
    features = fetch_sql_rows(ACTIVITY_SQL, data_dir)
    actual = sorted(clustering.cluster_user_activity(spark, data_dir).collect())
    assert_good_clustering(actual, features, k=6)
    points = z_scores(to_feature_matrix(features))
    axes, variance_ratios = principal_axes(points)
    assert np.allclose([(row.pc1, row.pc2) for row in actual], points @ axes.T)
    expected = [(pc, *axes[pc - 1], variance_ratios[pc - 1]) for pc in (1, 2)]
    assert_rows(clustering.activity_principal_components(spark, data_dir), expected)


def test_scatter_points_preserve_user_count_and_mean(spark, data_dir):
    features = to_feature_matrix(fetch_sql_rows(ACTIVITY_SQL, data_dir))
    points = clustering.activity_scatter_points(spark, data_dir).collect()
    for plot, centre in {
        "components": [0, 0],
        "spend_by_visits": features.mean(0)[::2],
    }.items():
        x, y, user_counts = np.array([row[2:] for row in points if row.plot == plot]).T
        assert len(user_counts) < user_counts.sum() == len(features)
        assert np.allclose(np.average([x, y], axis=1, weights=user_counts), centre)


def test_segment_assignments_names_and_summary_match_reference(spark, data_dir):
    actual = sorted(clustering.segment_customers(spark, data_dir).collect())
    assert_good_clustering(actual, fetch_sql_rows(RFM_SQL, data_dir), k=4)
    features = to_feature_matrix(actual)
    names = np.array([row.segment for row in actual])
    max_median_spend = max(
        np.median(features[names == name, 2]) for name in SEGMENT_NAMES
    )

    def summarize_segment(name):
        members = features[names == name]
        (recency, frequency, spend), medians = members.mean(axis=0), np.median(
            members, axis=0
        )
        cost = len(members) * z_scores(members, features).var(axis=0).sum()
        loyalty = spend * frequency / (recency + 1)
        weight = 500 + 2000 * medians[2] / max_median_spend
        return name, len(members), len(actual), cost, loyalty, *medians, weight

    expected = [summarize_segment(name) for name in SEGMENT_NAMES]
    assert expected == sorted(expected, key=lambda row: -row[4])
    assert_rows(clustering.segment_summary_report(spark, data_dir), expected)


def test_refined_centres_match_reference_lloyd(spark, data_dir):
    points = z_scores(to_feature_matrix(fetch_sql_rows(RFM_SQL, data_dir)))
    centres, labels = run_lloyd(points, FIXED_CENTROIDS)
    sizes = np.bincount(labels, minlength=4).tolist()
    costs = np.bincount(
        labels, ((points - centres[labels]) ** 2).sum(axis=1), minlength=4
    )
    expected = [(i, *centres[i], sizes[i], costs[i]) for i in range(4)]
    assert_rows(clustering.refine_rfm_centres(spark, data_dir), expected)


def test_saved_model_scores_new_data_with_training_scaler(spark, data_dir):
    train_features = to_feature_matrix(fetch_sql_rows(RFM_SQL, data_dir))
    scoring_rows = fetch_sql_rows(LATER_RFM_SQL, data_dir)
    actual = sorted(clustering.score_with_saved_model(spark, data_dir).collect())
    assert [row[:4] for row in actual] == scoring_rows
    train_rows = sorted(clustering.segment_customers(spark, data_dir).collect())
    centres = cluster_means(
        z_scores(train_features), np.array([row.cluster for row in train_rows])
    )
    sq_dists = squared_distances(
        z_scores(to_feature_matrix(scoring_rows), train_features), centres
    )
    assert [row.cluster for row in actual] == sq_dists.argmin(axis=1).tolist()
    assert np.allclose([row[5:8] for row in actual], centres[sq_dists.argmin(axis=1)])
    assert np.allclose([row.distance for row in actual], np.sqrt(sq_dists.min(axis=1)))


def test_silhouette_scores_match_pairwise_reference(spark, awkward_dir):
    points = z_scores(to_feature_matrix(fetch_sql_rows(RFM_SQL, awkward_dir)))
    labels = squared_distances(points, np.array(FIXED_CENTROIDS)).argmin(axis=1)

    def compute_silhouette(sq_dists, label):
        if sum(labels == label) == 1:
            return 0.0
        a = sq_dists[labels == label].sum() / (sum(labels == label) - 1)
        b = min(
            sq_dists[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        return (b - a) / max(a, b)

    scores = np.array(
        list(map(compute_silhouette, squared_distances(points, points), labels))
    )
    expected = [
        (int(cluster), scores[labels == cluster].mean()) for cluster in set(labels)
    ]
    actual = segments.segment_silhouette(spark, awkward_dir)
    assert_rows(actual.select("cluster", "mean_silhouette"), expected)


def test_fit_finds_small_outlier_cluster_in_large_dataset(spark, tmp_path):
    true_centres = np.array([[0, 0], [0, 30], [30, 0], [900, 900]])
    points = true_centres.repeat([9000, 6000, 4000, 3], axis=0)
    points = points + np.random.default_rng(1).normal(size=points.shape)
    features = make_df(spark, points.tolist(), "x double, y double")
    ClusterModel.fit(features, ["x", "y"], k=4).save(spark, str(tmp_path))
    sizes = (
        ClusterModel.load(spark, str(tmp_path))
        .assign(features)
        .groupBy("cluster")
        .count()
    )
    assert sorted(count for _, count in sizes.collect()) == [3, 4000, 6000, 9000]
    with pytest.raises(TillhouseError, match="no saved model"):
        ClusterModel.load(spark, str(tmp_path / "absent"))


def test_initialization_avoids_poor_local_optima_on_small_samples(spark):
    """Fit 15 samples in the same passes, selecting each with its own 0/1 weight column."""
    rngs = np.random.default_rng(4).spawn(15)
    samples = [z_scores(rng.lognormal(sigma=1.5, size=(60, 3))) for rng in rngs]
    rows = [
        (*point, i) for i, points in enumerate(samples) for point in points.tolist()
    ]
    features = make_df(spark, rows, "x double, y double, v double, sample int")
    identity_scaler = Scaler(features.columns[:3], len(rows), [0.0] * 3, [1.0] * 3)
    weight_cols = [(features["sample"] == i).cast("int") for i in range(15)]
    fit_specs = [(k, i) for k in (4, 7, 10) for i in range(15)]
    with cached_points(features, identity_scaler, weight_cols) as points:
        for (k, i), run in zip(
            fit_specs, find_best_clusterings(points, fit_specs), strict=True
        ):
            assert run.cost <= COST_MARGIN * best_cost(samples[i], k)


def test_cost_on_large_heavy_tailed_data_is_close_to_best_of_ten_reference_runs(spark):
    features = np.random.default_rng(5).lognormal(sigma=2, size=(50_000, 3))
    for row in elbow_curve(
        make_df(spark, features.tolist(), ACTIVITY_SCHEMA)
    ).collect():
        assert row.cost <= COST_MARGIN * best_cost(z_scores(features), row.k)


def test_initial_centres_are_sampled_from_all_points_by_weight(spark):
    features = make_df(
        spark, [(float(x),) for x in [*range(20), *[0] * 18]], "x double"
    )
    with cached_points(features, Scaler(["x"], 38, [0.0], [1.0])) as points:
        first_centres = [
            centres[0, 0]
            for centres in sample_initial_centres(points, {0: 1}, 300, seed=1)[0]
        ]
    assert set(first_centres) == set(range(20))
    assert first_centres.count(0) / len(first_centres) == pytest.approx(0.5, abs=0.06)


def test_partition_count_scales_with_point_count(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.learning.points.POINTS_PER_TASK", 10)
    with cached_points(spark.range(700), Scaler(["id"], 700, [0.0], [1.0])) as points:
        assert points.rdd.getNumPartitions() == 70


@pytest.mark.parametrize("groups", [2, 3, 5])
def test_suggested_k_matches_true_cluster_count(spark, groups):
    true_centres = np.array(
        [[1, 0, 0], [-0.5, 0.9, 0.1], [-0.5, -0.9, 0.2], [0, 0, 1], [0, 0, -1]]
    )
    features = 1000 * true_centres[:groups].repeat(40, axis=0)
    features += np.random.default_rng(6).normal(size=features.shape)
    curve = suggest_cluster_count(make_df(spark, features.tolist(), ACTIVITY_SCHEMA))
    assert_rows(curve.filter("suggested").select("k"), [(groups,)])


def test_fit_is_independent_of_partitioning(spark):
    points = np.random.default_rng(2).exponential(size=(3000, 2))
    features = make_df(spark, points.tolist(), "x double, y double")
    model_a, model_b = (
        ClusterModel.fit(features.repartition(n), ["x", "y"], k=3) for n in (1, 7)
    )
    assert np.allclose(model_a.centres, model_b.centres)


def test_fewer_distinct_customers_than_clusters(spark, tmp_path):
    events = [event(user=user, price=1 + user % 2) for user in range(5)]
    input_dir = write_dataset(tmp_path, {"shop_events": events})
    actual = clustering.segment_customers(spark, input_dir).select(
        "user_id", "cluster", "segment"
    )
    assert_rows(
        actual, [(user, user % 2, SEGMENT_NAMES[1 - user % 2]) for user in range(5)]
    )
    assert_rows(
        clustering.elbow_curve(spark, input_dir), [(k, 5, 0.0) for k in range(2, 11)]
    )


def test_single_customer_has_cluster_but_no_principal_components(spark, tmp_path):
    input_dir = write_dataset(tmp_path, {"shop_events": [event()]})
    assert_rows(
        clustering.cluster_user_activity(spark, input_dir), [(1, 1, 1, 1, 0, 0.0, 0.0)]
    )
    assert clustering.activity_principal_components(spark, input_dir).isEmpty()
    assert clustering.segment_stability(spark, input_dir).count() == 2


@pytest.mark.parametrize(
    "query",
    [
        clustering.suggest_cluster_count,
        clustering.activity_scatter_points,
        clustering.activity_principal_components,
        clustering.sample_users_for_clustering,
        clustering.segment_customers,
        clustering.segment_summary_report,
        clustering.score_with_saved_model,
        clustering.segment_stability,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_empty_input_leaves_centres_unchanged_and_is_logged(spark, empty_dir, caplog):
    expected = [(i, *centre, 0, 0.0) for i, centre in enumerate(FIXED_CENTROIDS)]
    assert_rows(clustering.refine_rfm_centres(spark, empty_dir), expected)
    clustering.segment_customers(spark, empty_dir)
    assert "no customers" in caplog.text


def test_segments_are_stable_for_separated_clusters_but_not_for_noise(spark):
    noise = np.random.default_rng(3).normal(size=(400, 3))
    true_centres = np.array([[0, 0, 0], [50, 0, 0], [0, 50, 0], [0, 0, 50]]).repeat(
        100, axis=0
    )

    def compute_stability(points):
        rows = [(user, *point) for user, point in enumerate(points.tolist())]
        actual = segment_stability(make_df(spark, rows, RFM_SCHEMA), refits=5).collect()
        assert sorted(row.segment for row in actual) == sorted(
            [*SEGMENT_NAMES, ALL_CUSTOMERS]
        )
        assert sum(row.customers for row in actual) == 2 * 400
        return next(row for row in actual if row.segment == ALL_CUSTOMERS)

    separated_stats = compute_stability(true_centres + noise)
    noise_stats = compute_stability(noise)
    assert separated_stats.min_kept_share == separated_stats.mean_jaccard == 1
    assert 0.25 < noise_stats.mean_jaccard < noise_stats.mean_kept_share < 0.9


def test_user_sample_has_exact_size_and_is_uniform_and_deterministic(spark, sample_dir):
    population = fetch_sql_rows(ACTIVITY_SQL, sample_dir)
    sample = clustering.sample_users_for_clustering(spark, sample_dir).collect()
    assert len(sample) == len({*map(tuple, sample)} & {*population}) == 1000
    sample_cols, pop_cols = (
        np.sort(np.array(rows, dtype=float), axis=0).T for rows in (sample, population)
    )
    for sample_col, pop_col in zip(sample_cols, pop_cols, strict=True):
        ecdfs = [
            np.searchsorted(col, pop_col, "right") / len(col)
            for col in (sample_col, pop_col)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.05
    assert_rows(
        sample_users(ShopDataset(spark, sample_dir).log().repartition(5)), sample
    )


def test_sample_of_small_dataset_includes_all_users(spark, awkward_dir):
    sample = clustering.sample_users_for_clustering(spark, awkward_dir)
    assert_rows(sample, fetch_sql_rows(ACTIVITY_SQL, awkward_dir))
