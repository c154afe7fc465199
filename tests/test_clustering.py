"""Test the clustering jobs against in-memory reference implementations."""

import itertools
import math

import numpy as np
import pytest

from stationlab.learners import kmeans, mixture, points, saved
from stationlab.plans import clustering
from stationlab.plans.shared_sql import TEMPERATURE_DAYS
from stationlab.sources.tables import load
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    query,
    make_reading,
    load_valid_points,
    write_tables,
)


@pytest.fixture(scope="module", params=["archive", "awkward"])
def data(request, archive, tmp_path_factory):
    if request.param == "archive":
        return archive
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="module")
def vectors(data):
    return load_valid_points(data, "cluster_points", 3)["features"]


def lloyd_step(vectors, centres):
    distances = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    cluster_masks = [
        distances.argmin(axis=1) == cluster for cluster in range(len(centres))
    ]
    new_centres = np.array(
        [
            vectors[m].mean(axis=0) if m.any() else c
            for m, c in zip(cluster_masks, centres)
        ]
    )
    costs = [distances.min(axis=1)[m].sum() for m in cluster_masks]
    return (
        new_centres,
        [int(m.sum()) for m in cluster_masks],
        costs,
        ((new_centres - centres) ** 2).sum(),
    )


def gaussian_log_density(vectors, mean, covariance):
    offsets = vectors - mean
    mahalanobis_sq = (offsets * np.linalg.solve(covariance, offsets.T).T).sum(axis=1)
    return (
        mahalanobis_sq,
        -(mahalanobis_sq + np.linalg.slogdet(2 * math.pi * covariance)[1]) / 2,
    )


def em_step(vectors, model):
    log_joint = np.array(
        [np.log(w) + gaussian_log_density(vectors, m, c)[1] for w, m, c in zip(*model)]
    )
    log_likelihoods = np.logaddexp.reduce(log_joint)
    responsibilities = np.exp(log_joint - log_likelihoods)
    updated_model = (
        responsibilities.mean(axis=1),
        np.array(
            [np.average(vectors, axis=0, weights=resp) for resp in responsibilities]
        ),
        np.array(
            [
                np.cov(vectors.T, aweights=resp, bias=True) + 1e-6 * np.eye(3)
                for resp in responsibilities
            ]
        ),
    )
    return (
        updated_model,
        log_likelihoods.sum(),
        sum(np.abs(a - b).sum() for a, b in zip(updated_model, model)),
    )


def column_to_array(rows, column, *shape):
    return np.array([row[column] for row in sorted(rows)]).reshape(shape or -1)


def to_mixture_params(rows):
    weights, means, covariances = (
        column_to_array(rows, column, 3, 3, 3)
        for column in ("weight", "mean", "covariance")
    )
    return weights[:, 0, 0], means[:, :, 0], covariances


def assert_valid_kmeans_sweep(rows, vectors, max_k):
    assert {row.k for row in rows} == set(range(1, max_k + 1))
    total_costs = []
    for _, model_rows in itertools.groupby(sorted(rows), lambda row: row.k):
        model_rows = list(model_rows)
        _, counts, costs, shift = lloyd_step(
            vectors, np.array([row[2:5] for row in model_rows])
        )
        assert (
            [row.n_points for row in model_rows] == counts
            and all(counts)
            and shift <= 0.01
        )
        assert [row.cost for row in model_rows] == pytest.approx(costs)
        total_costs.append(sum(costs))
    assert all(a > b for a, b in itertools.pairwise(total_costs))
    assert min(rows)[2:5] == pytest.approx(vectors.mean(axis=0))


def assert_valid_mixture_sweep(rows, vectors, max_k):
    assert {row.k for row in rows} == set(range(1, max_k + 1))
    log_likelihoods = []
    for k, model_rows in itertools.groupby(sorted(rows), lambda row: row.k):
        model_rows = list(model_rows)
        model = (
            column_to_array(model_rows, "weight"),
            column_to_array(model_rows, "mean", k, 3),
            column_to_array(model_rows, "covariance", k, 3, 3),
        )
        assert model[0].min() > 0 and model[0].sum() == pytest.approx(1)
        assert len(np.unique(model[1], axis=0)) == k
        assert (
            np.array_equal(model[2], model[2].mT)
            and np.linalg.eigvalsh(model[2]).min() > 0
        )
        updated_model, log_likelihood, _ = em_step(vectors, model)
        assert model_rows[0].log_likelihood == pytest.approx(log_likelihood)
        assert model_rows[0].bic == pytest.approx(
            (10 * k - 1) * math.log(len(vectors)) - 2 * log_likelihood
        )
        assert em_step(vectors, updated_model)[1] - log_likelihood < 0.001 * len(
            vectors
        )
        log_likelihoods.append(log_likelihood)
    assert all(a < b for a, b in itertools.pairwise(log_likelihoods))
    assert {row.k for row in rows if row.best} == {min(rows, key=lambda row: row.bic).k}


def test_kmeans_converges(spark, data, vectors):
    rows = clustering.kmeans_fit(spark, data).collect()
    _, counts, _, shift = lloyd_step(vectors, column_to_array(rows, "centre", 2, 3))
    assert shift <= 0.01 and all(counts)
    assert column_to_array(rows, "n_points", 2, 3)[:, 0].tolist() == counts


def test_kmeans_warm_start_matches_reference(spark, data, vectors):
    centres, shift, iterations = (
        np.array(clustering.WARM_START_CENTRES, float),
        math.inf,
        0,
    )
    while shift > 0.001:
        (centres, counts, _, shift), iterations = (
            lloyd_step(vectors, centres),
            iterations + 1,
        )
    expected = [
        (c, d, float(x), counts[c], iterations) for (c, d), x in np.ndenumerate(centres)
    ]
    assert_same_rows(clustering.kmeans_warm_start(spark, data), expected)


def test_kmeans_cost_decreases_with_k(spark, data, vectors):
    assert_valid_kmeans_sweep(
        clustering.kmeans_choose_k(spark, data).collect(), vectors, 6
    )


def test_gmm_converges(spark, data, vectors):
    model = to_mixture_params(clustering.gmm_fit(spark, data).collect())
    assert model[0].sum() == pytest.approx(1) and len(np.unique(model[1], axis=0)) == 3
    assert (
        np.array_equal(model[2], model[2].mT) and np.linalg.eigvalsh(model[2]).min() > 0
    )
    assert em_step(vectors, model)[2] <= 0.01


def test_gmm_warm_start_matches_reference(spark, data, vectors):
    model = (
        np.full(3, 1 / 3),
        np.array(clustering.KNOWN_CENTRES),
        np.array([np.eye(3)] * 3),
    )
    change, iterations = math.inf, 0
    while change > 0.001 and iterations < 50:
        (model, _, change), iterations = em_step(vectors, model), iterations + 1
    rows = clustering.gmm_warm_start(spark, data).collect()
    assert {row.n_rounds for row in rows} == {iterations}
    for actual, expected in zip(to_mixture_params(rows), model):
        np.testing.assert_allclose(actual, expected, rtol=1e-6, atol=1e-9)


def test_gmm_likelihood_increases_with_k(spark, data, vectors):
    assert_valid_mixture_sweep(
        clustering.gmm_choose_components(spark, data).collect(), vectors, 4
    )


def test_sweeps_handle_skewed_data_with_three_distinct_vectors(spark, tables):
    vectors = np.array(
        [[0.0, 0.0, 0.0]] * 9000 + [[1.0, 0.0, 0.0]] * 5000 + [[0.0, 7.0, 0.0]]
    )
    data_dir = tables(cluster_points=enumerate(vectors.tolist()))
    assert_valid_kmeans_sweep(
        clustering.kmeans_choose_k(spark, data_dir).collect(), vectors, 3
    )
    assert_valid_mixture_sweep(
        clustering.gmm_choose_components(spark, data_dir).collect(), vectors, 3
    )


def test_single_centre_equals_mean_when_initialised_within_tolerance(spark, tables):
    vectors = np.array([[0.0, 0.0, 0.0], [0.01, 0.0, 0.0], [0.01, 0.0, 0.0]])
    data_dir = tables(cluster_points=enumerate(vectors.tolist()))
    assert_valid_kmeans_sweep(
        clustering.kmeans_choose_k(spark, data_dir).collect(), vectors, 2
    )


def test_sweeps_recover_from_degenerate_initialisation(spark, archive, monkeypatch):
    def init_centres_at_origin(sample, k, seed):
        return np.zeros((k, 3))

    monkeypatch.setattr(kmeans, "rehearse", init_centres_at_origin)
    monkeypatch.setattr(mixture, "rehearse", init_centres_at_origin)
    vectors = load_valid_points(archive, "cluster_points", 3)["features"]
    rows = clustering.kmeans_choose_k(spark, archive, max_k=4).collect()
    assert_valid_kmeans_sweep(rows, vectors, 4)
    rows = clustering.gmm_choose_components(spark, archive, max_k=3).collect()
    assert_valid_mixture_sweep(rows, vectors, 3)


@pytest.mark.parametrize("job", [clustering.kmeans_fit, clustering.gmm_fit])
def test_seeded_fits_ignore_row_order_and_ids(spark, archive, tables, job):
    reversed_vectors = load_valid_points(archive, "cluster_points", 3)["features"][
        ::-1
    ].tolist()
    assert_same_rows(
        job(spark, tables(cluster_points=enumerate(reversed_vectors))),
        job(spark, archive),
    )


@pytest.mark.parametrize("job", [clustering.kmeans_fit, clustering.gmm_fit])
def test_fit_returns_empty_with_too_few_distinct_vectors(spark, tables, job):
    assert job(
        spark, tables(cluster_points=[(1, [0.0] * 3), (2, [-0.0] * 3)])
    ).isEmpty()


def test_clustering_jobs_handle_empty_input(spark, tables):
    data_dir = tables()
    for job in (
        clustering.kmeans_choose_k,
        clustering.gmm_warm_start,
        clustering.gmm_choose_components,
        clustering.gaussian_outliers,
        clustering.station_climate_zones,
    ):
        assert job(spark, data_dir).isEmpty()
    initial_centres = np.ndenumerate(np.array(clustering.WARM_START_CENTRES))
    expected = [
        (cluster, dim, float(value), 0, 1) for (cluster, dim), value in initial_centres
    ]
    assert_same_rows(clustering.kmeans_warm_start(spark, data_dir), expected)


def test_zero_responsibility_component_keeps_mean_and_covariance(spark, tables):
    data_dir = tables(cluster_points=[(1, [900.0, 0.0, 0.0]), (2, [902.0, 0.0, 0.0])])
    weights, means, covariances = to_mixture_params(
        clustering.gmm_warm_start(spark, data_dir).collect()
    )
    assert weights.tolist() == [0, 1, 0]
    assert means.tolist() == [[0, 0, 0], [901, 0, 0], [-4, 8, 6]]
    assert np.array_equal(covariances[0], np.eye(3))


@pytest.mark.parametrize(
    "job", [clustering.kmeans_warm_start, clustering.gmm_warm_start]
)
def test_interrupted_fit_resumes_from_checkpoint(
    spark, archive, tmp_path, monkeypatch, job
):
    expected = job(spark, archive).collect()
    pass_counter = itertools.count(1)
    original_total = points.PointBlocks.total

    def fail_third_pass(blocks, statistic):
        if next(pass_counter) == 3:
            raise InterruptedError
        return original_total(blocks, statistic)

    monkeypatch.setattr(points.PointBlocks, "total", fail_third_pass)
    with pytest.raises(InterruptedError):
        job(spark, archive, str(tmp_path))
    assert job(spark, archive, str(tmp_path)).collect() == expected
    assert next(pass_counter) == expected[0].n_rounds + 2
    with pytest.raises(ValueError, match="different start"):
        job(spark, archive, str(tmp_path), [[1, 2, 3]])


def test_saved_models_label_points_and_refit_when_input_changes(
    spark, tables, tmp_path
):
    for shift in (0.0, 3.0):
        vectors = np.random.default_rng(1).normal(shift, 0.5, (90, 3))
        vectors += np.repeat(clustering.KNOWN_CENTRES, 30, axis=0)
        data_dir = tables(cluster_points=enumerate(vectors.tolist()))
        labeled_rows = clustering.apply_stored_clusterings(
            spark, data_dir, str(tmp_path)
        ).collect()
    centres = saved.read_centres(spark, f"{tmp_path}/kmeans")
    model = saved.read_mixture(spark, f"{tmp_path}/mixture")
    refitted_df = clustering.gmm_warm_start(spark, data_dir).drop("n_rounds")
    assert_same_rows(saved.mixture_to_df(spark, model), refitted_df, rel=0, abs_tol=0)

    offsets = vectors[:, None] - model.means
    mahalanobis_sq = np.einsum(
        "pci,cij,pcj->pc", offsets, np.linalg.inv(model.covariances), offsets
    )
    joint = (
        model.weights
        * np.exp(-mahalanobis_sq / 2)
        / np.linalg.det(2 * np.pi * model.covariances) ** 0.5
    )
    distances = np.square(vectors[:, None] - centres).sum(axis=2)
    columns = (
        distances.argmin(1),
        distances.min(1),
        joint.argmax(1),
        joint.max(1) / joint.sum(1),
    )
    expected = zip(
        range(90), *(column.tolist() for column in (*columns, np.log(joint.sum(1))))
    )
    assert_same_rows(labeled_rows, expected)

    outlier_dir = tables(cluster_points=[(1, [1e6, 0.0, 0.0])])
    (row,) = clustering.apply_stored_clusterings(
        spark, outlier_dir, models=str(tmp_path)
    ).collect()
    assert all(map(math.isfinite, row))
    assert clustering.apply_stored_clusterings(spark, tables()).isEmpty()


def test_shuffle_aggregation_matches_driver_aggregation(spark, archive, monkeypatch):
    expected = clustering.gmm_warm_start(spark, archive).collect()
    monkeypatch.setattr(points, "FETCHED_SUMS", 0)
    assert_same_rows(clustering.gmm_warm_start(spark, archive), expected)


def test_gaussian_outliers_are_scored_per_class(spark, data):
    labeled_points, expected = load_valid_points(data, "labeled_points", 5, (0, 1)), []
    for label in (0, 1):
        class_mask = labeled_points["class_label"] == label
        features = labeled_points["features"][class_mask]
        covariance = np.cov(features.T, bias=True) + 1e-6 * np.eye(5)
        scores = (
            column.tolist()
            for column in gaussian_log_density(
                features, features.mean(axis=0), covariance
            )
        )
        ids = labeled_points["point_id"][class_mask].tolist()
        expected += [
            (n, label, dist_sq, log_density, dist_sq > 25)
            for n, dist_sq, log_density in zip(ids, *scores)
        ]
    assert any(row[-1] for row in expected)
    assert_same_rows(clustering.gaussian_outliers(spark, data), expected)


def test_moments_are_numerically_stable_with_large_offset(spark, tables):
    rows = [(n, [2.0**23 + n % 2, 1.0], n % 3) for n in range(30_000)]
    moments_df = clustering.wide_class_moments(spark, tables(embeddings=rows), width=2)
    variances_df = moments_df.filter("dim_i = dim_j").select(
        "label", "dim_i", "covariance"
    )
    assert_same_rows(
        variances_df, [(n, *v) for n in range(3) for v in [(0, 0.25), (1, 0.0)]]
    )


def test_responsibilities_sum_to_one_for_extreme_outlier(spark, tables):
    data_dir = tables(cluster_points=[(1, [1e200, -1e200, 1e308])])
    rows = clustering.gmm_responsibilities(spark, data_dir).collect()
    assert sum(row.responsibility for row in rows) == pytest.approx(1)
    assert all(math.isfinite(row.log_density) for row in rows)


def test_climate_zones(spark, data):
    statement = f"""
        SELECT station, avg(midrange) FILTER (month(obs_date) IN (12, 1, 2)) AS winter,
               avg(midrange) FILTER (month(obs_date) IN (6, 7, 8)) AS summer
        FROM {TEMPERATURE_DAYS} GROUP BY station HAVING winter + summer IS NOT NULL
    """
    rows = clustering.station_climate_zones(spark, data).collect()
    assert_same_rows([row[:3] for row in rows], query(data, statement))
    seasonal_means = np.array([row[1:3] for row in rows])
    zones = np.array([row.zone for row in rows])
    centres = np.array(
        [seasonal_means[zones == zone].mean(axis=0) for zone in range(3)]
    )
    distances = np.linalg.norm(seasonal_means[:, None] - centres, axis=2)
    assert (np.diff(centres[:, 0]) > 0).all()
    assert (distances[np.arange(len(rows)), zones] - distances.min(axis=1)).max() <= 0.1


def test_two_stations_produce_two_zones(spark, tables):
    readings = [
        make_reading(station_id, date, None, value)
        for station_id, value in [(1, 5.0), (2, -5.0)]
        for date in ("2013-01-01", "2013-07-01")
    ]
    zones_df = clustering.station_climate_zones(
        spark, tables(temperature_readings=readings)
    )
    assert_same_rows(zones_df, [(1, 5.0, 5.0, 1), (2, -5.0, -5.0, 0)])
