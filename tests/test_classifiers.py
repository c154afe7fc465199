"""Test linear models against slow, independent reference solvers, and check classifier tie-breaking."""

import numpy as np
import pytest
from stationlab.plans import classifiers
from stationlab.plans.shared_sql import TEMPERATURE_DAYS
from stationlab.sources.tables import load
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    SQL_STATEMENTS,
    assert_same_rows,
    query,
    to_tuples,
    load_valid_points,
    write_tables,
)

CORNERS = [[0.0, 0.0], [0.0, 2.0], [4.0, 0.0], [4.0, 2.0]]


@pytest.fixture(scope="module", params=["archive", "awkward"])
def data(request, archive, tmp_path_factory):
    if request.param == "archive":
        return archive
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="module")
def training(data):
    """Return the point IDs and the feature vectors multiplied by their labels (-1 or 1)."""
    points = load_valid_points(data, "signed_points", 4, (-1, 1))
    return points["point_id"], points["features"] * points["class_label"][:, None]


def logistic_slope(margins):
    return -np.exp(-np.logaddexp(0, margins))


def hinge_slope(margins):
    return -2 * np.maximum(1 - margins, 0)


def solve_by_coordinate_descent(signed_features, loss_derivative, penalty):
    """Minimise the regularised loss along one decorrelated direction at a time, by bisection on the derivative."""
    directions = np.linalg.svd(signed_features, full_matrices=False)[2]
    weights = np.zeros(signed_features.shape[1])
    while True:
        prev_weights = weights
        for direction in directions:
            margins = signed_features @ weights
            projections = signed_features @ direction
            low = -50.0
            high = 50.0
            while high - low > 1e-13:
                step = (low + high) / 2
                derivative = loss_derivative(margins + step * projections) @ projections
                derivative += penalty * (weights @ direction + step)
                low, high = (low, step) if derivative > 0 else (step, high)
            weights = weights + step * direction
        if np.abs(weights - prev_weights).max() < 1e-10:
            return weights


def collect_weights(weights_df):
    return [row.weight for row in sorted(weights_df.collect())]


def test_logistic_fit_matches_ten_steps_of_batch_gradient_descent(
    spark, data, training
):
    _, signed_features = training
    weights = np.zeros(4)
    for _ in range(10):
        weights -= logistic_slope(signed_features @ weights) @ signed_features
    assert collect_weights(classifiers.logistic_fit(spark, data)) == pytest.approx(
        weights, rel=1e-6
    )


def test_svm_fit_matches_reference_solver(spark, data, training):
    expected = solve_by_coordinate_descent(training[1], hinge_slope, penalty=1)
    assert collect_weights(classifiers.svm_fit(spark, data)) == pytest.approx(
        expected, abs=1e-7
    )


def test_logistic_scores_match_reference_for_all_valid_points(spark, data, training):
    points = load_valid_points(data, "signed_points", 4)
    scores = points["features"] @ solve_by_coordinate_descent(
        training[1], logistic_slope, penalty=0
    )
    probabilities = zip(
        points["point_id"].tolist(), (-logistic_slope(-scores)).tolist()
    )
    expected = [
        (point_id, prob, 1 if prob >= 0.5 else -1) for point_id, prob in probabilities
    ]
    assert_same_rows(
        classifiers.logistic_train_and_score(spark, data), expected, rel=1e-5
    )


def test_cross_validation(spark, data, training):
    ids, signed_features = training
    expected = []
    for fold in range(5):
        holdout = signed_features[ids % 5 == fold]
        train = signed_features[ids % 5 != fold]
        for model, loss_derivative, penalty, loss in [
            ("logistic", logistic_slope, 0, lambda m: np.logaddexp(0, -m)),
            ("svm", hinge_slope, 1, lambda m: np.maximum(1 - m, 0) ** 2),
        ]:
            margins = holdout @ solve_by_coordinate_descent(
                train, loss_derivative, penalty
            )
            metrics = (
                len(margins),
                float(loss(margins).mean()),
                int((margins > 0).sum()),
            )
            expected.append((model, fold, *metrics))
    assert_same_rows(
        classifiers.linear_cross_validation(spark, data), expected, rel=1e-5
    )


def test_frost_model_matches_reference_solver(spark, data):
    statement = f"""
        WITH days AS {TEMPERATURE_DAYS}
        SELECT if(b.min_value < 0, 1, -1), 1, a.min_value, a.max_value
        FROM days a JOIN days b ON a.station = b.station AND b.obs_date = a.obs_date + 1
    """
    examples = np.array(to_tuples(query(data, statement)))
    weights = solve_by_coordinate_descent(
        examples[:, 1:] * examples[:, :1], logistic_slope, penalty=1
    ).tolist()
    expected = zip(["constant", "min_today", "max_today"], weights, [len(examples)] * 3)
    assert_same_rows(
        classifiers.frost_tomorrow_logistic(spark, data), expected, abs_tol=1e-7
    )


def test_fixed_step_gradient_descent_on_squared_hinge_loss(spark, tables):
    data_dir = tables(signed_points=zip(range(4), [-1, -1, 1, 1], CORNERS))
    for iterations, expected in [(1, [0.16, 0]), (2, [0.216, -0.0256])]:
        weights_df = classifiers.svm_fit(
            spark, data_dir, width=2, step=0.01, passes=iterations
        )
        assert collect_weights(weights_df) == pytest.approx(expected)


@pytest.mark.parametrize(
    "job",
    [
        classifiers.logistic_fit,
        classifiers.svm_fit,
        classifiers.frost_tomorrow_logistic,
    ],
)
def test_empty_training_set_returns_zero_weights(spark, tables, job):
    assert set(collect_weights(job(spark, tables()))) == {0}


def test_logistic_handles_separable_data_with_collinear_features(spark, tables):
    rows = [(1, 1, [1.0, 2.0, 0.0, 0.0]), (2, -1, [-3.0, -6.0, 0.0, 0.0])]
    scored_df = classifiers.logistic_train_and_score(spark, tables(signed_points=rows))
    assert_same_rows(scored_df, [(1, 1.0, 1), (2, 0.0, -1)])


def test_tied_vote_predicts_one_for_knn_and_zero_for_radius(spark, tables):
    data_dir = tables(
        labeled_points=zip(range(4), [0, 0, 1, 1], CORNERS),
        query_points=[(9, [2.0, 0.0])],
    )
    assert classifiers.knn_classify(spark, data_dir, width=2, k=4).collect() == [
        (9, 0.5, 1)
    ]
    assert classifiers.radius_classify(spark, data_dir, 2, radius=2).collect() == [
        (9, 2, 0.5, 0)
    ]
    assert classifiers.radius_classify(spark, data_dir, 2, radius=1).collect() == [
        (9, 0, None, None)
    ]


def test_naive_bayes_matches_hand_computed_scores(spark, tables):
    rows = ["ax0", "ay0", "bx0", "ax1", "by1"]
    examples = [
        (example_id, a, b, int(label)) for example_id, (a, b, label) in enumerate(rows)
    ]
    data_dir = tables(category_examples=[*examples, (5, "c", "x", None)])
    scored_df = classifiers.naive_bayes_classify(spark, data_dir).filter(
        "example_id IN (0, 5)"
    )
    assert_same_rows(
        scored_df, [(0, 4 / 15, 1 / 10, 8 / 3, 0), (5, 0.0, 0.0, None, None)]
    )


def test_naive_bayes_tie_breaking_ignores_rounding_error(spark, tables):
    rows = [
        "ax0",
        "ay0",
        "by0",
        "ax1",
        "ay1",
        "ay1",
        "ay1",
        "ay1",
        "ay1",
        "by1",
        "by1",
        "by1",
    ]
    examples = [
        (example_id, a, b, int(label)) for example_id, (a, b, label) in enumerate(rows)
    ]
    tied_row = min(
        classifiers.naive_bayes_classify(
            spark, tables(category_examples=examples)
        ).collect()
    )
    assert tied_row.odds == pytest.approx(1) and tied_row.prediction == 1


@pytest.mark.parametrize(
    ("rule", "winners"),
    [
        (lambda vectors: vectors[:, 0] * vectors[:, 1] > 0, {"knn", "radius"}),
        (lambda vectors: vectors[:, 0] - vectors[:, 1] > 15, {"logistic", "svm"}),
    ],
    ids=["quadrants", "offset plane"],
)
def test_model_selection_picks_expected_model_family(spark, tables, rule, winners):
    vectors = np.random.default_rng(5).normal(0, 20, (3300, 5))
    labels = rule(vectors).astype(int).tolist()
    data_dir = tables(
        labeled_points=zip(range(300, 3300), labels[300:], vectors[300:].tolist()),
        query_points=[*enumerate(vectors[:300].tolist()), (-1, None)],
    )
    rows = classifiers.classifier_selection(spark, data_dir).collect()
    accuracy = np.mean([row.prediction == labels[row.query_id] for row in rows])
    assert len(rows) == 300 and rows[0].model in winners
    assert accuracy > 0.85 and abs(accuracy - rows[0].holdout_accuracy) < 0.06
    best_row = min(classifiers.classifier_leaderboard(spark, data_dir).collect())
    assert (best_row.model, best_row.setting, best_row.accuracy) == rows[0][2:]


def test_model_selection_predicts_null_without_training_data(spark, tables):
    rows = classifiers.classifier_selection(
        spark, tables(query_points=[(1, [0.0] * 5)])
    ).collect()
    assert [(row.query_id, row.prediction) for row in rows] == [(1, None)]


def test_holdout_is_20_percent_of_large_dataset(spark, tables):
    vectors = np.random.default_rng(1).normal(0, 60, (12_000, 2)).tolist()
    data_dir = tables(
        labeled_points=[(n, int(v[0] > 0), v) for n, v in enumerate(vectors)]
    )
    leaderboard = classifiers.classifier_leaderboard(spark, data_dir, width=2).collect()
    assert all(
        2250 < row.n_holdout < 2550 and row.accuracy > 0.95 for row in leaderboard
    )


def test_classify_point_files_fits_optimal_weights_per_file(spark, data, tmp_path):
    scored_df = classifiers.classify_point_files(spark, data, str(tmp_path))
    models = dict(spark.read.parquet(f"{tmp_path}/weights").collect())
    points = to_tuples(query(data, SQL_STATEMENTS["ingest_point_files"]))
    assert models.keys() == {file for _, file, label, _ in points if label is not None}
    for file_name, weights in models.items():
        file_points = [
            (label, x)
            for _, file, label, x in points
            if file == file_name and label is not None
        ]
        signed_features = np.array(
            [np.multiply(x, 1 if label == 1 else -1) for label, x in file_points]
        )
        # The optimal weights equal the ridge regression solution on the active set (points inside the margin).
        active = signed_features[signed_features @ weights < 1]
        expected_weights = active.T @ np.linalg.inv(
            np.eye(len(active)) / 2 + active @ active.T
        ).sum(axis=1)
        np.testing.assert_allclose(weights, expected_weights, rtol=1e-5, atol=1e-8)
    scores = [
        (*p[:3], float(np.dot(p[3], models[p[1]]))) for p in points if p[1] in models
    ]
    assert_same_rows(scored_df, [(*row, int(np.sign(row[3]))) for row in scores])
