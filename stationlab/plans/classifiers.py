"""Jobs for training, applying and evaluating classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stationlab.learners import grouped, linear, saved, selection, voting, weather
from stationlab.learners.bayes import NaiveBayes, evaluate_thresholds
from stationlab.learners.examples import classify_categories, classify_vectors
from stationlab.learners.points import filter_valid_points
from stationlab.neighbors.search import nearest
from stationlab.plans.ingest import ingest_point_files
from stationlab.session import new_scratch_path, create_small_dataframe
from stationlab.sources.delimited import PointLayout
from stationlab.sources.stored import read_table, write_table
from stationlab.sources.tables import DataLocation, load

CATEGORY_FEATURES = ("feature_a", "feature_b")
# Default linear model weights, used when the caller provides none.
KNOWN_WEIGHTS = (0.5, -0.375, 0.625, -0.25)
# Models that can classify user-supplied examples, and the default examples.
EXAMPLE_MODELS = ("knn", "radius", "naive_bayes")
KNOWN_EXAMPLES = (
    ("knn", "1;2;3;4;5"),
    ("radius", "0;0;0;0;0"),
    ("naive_bayes", "0;0"),
    ("naive_bayes", "0;site1"),
)


def nearest_points(
    spark: SparkSession, data: DataLocation, width: int = 5, k: int = 10
) -> DataFrame:
    """Return each query point's ``k`` nearest labeled points, with their ranks and distances."""
    neighbors = nearest(
        _load_labeled_points(spark, data, width),
        _load_query_points(spark, data, width),
        width,
        k,
    )
    return neighbors.select(
        "query_id", "neighbor_rank", "point_id", "class_label", "distance"
    )


def knn_classify(
    spark: SparkSession, data: DataLocation, width: int = 5, k: int = 10
) -> DataFrame:
    """Classify each query point by majority vote of its ``k`` nearest labeled points."""
    training = _load_labeled_points(spark, data, width)
    queries = _load_query_points(spark, data, width)
    return voting.classify_by_neighbors(training, queries, width, [k]).drop(
        "k", "n_points"
    )


def radius_classify(
    spark: SparkSession,
    data: DataLocation,
    width: int = 5,
    radius: float = 20.0,
    layout: PointLayout = "label_last",
) -> DataFrame:
    """Classify each query point by majority vote of all labeled points within ``radius``."""
    training = _load_labeled_points(spark, data, width, layout)
    queries = _load_query_points(spark, data, width)
    return voting.classify_by_radius(training, queries, width, [radius]).drop("radius")


def approx_neighbor_graph(
    spark: SparkSession, data: DataLocation, width: int = 5, k: int = 10
) -> DataFrame:
    """Build an approximate k-NN graph of the training points without comparing all pairs."""
    return voting.neighbor_graph(
        _load_labeled_points(spark, data, width), width, k
    ).select(
        col("query_id").alias("point_id"),
        "neighbor_rank",
        col("point_id").alias("neighbor_id"),
        "distance",
    )


def knn_choose_k(
    spark: SparkSession,
    data: DataLocation,
    width: int = 5,
    ks: Sequence[int] = (1, 5, 10, 20),
) -> DataFrame:
    """Compare values of k by leave-one-out accuracy over all training points."""
    return voting.leave_one_out(_load_labeled_points(spark, data, width), width, ks)


def naive_bayes_fit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Fit a naive Bayes model and return its priors and category frequencies."""
    return NaiveBayes.fit(
        load(spark, data, "category_examples"), CATEGORY_FEATURES
    ).to_frame()


def naive_bayes_classify(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Fit naive Bayes on the labeled examples, then classify every example."""
    examples = load(spark, data, "category_examples")
    scored = NaiveBayes.fit(examples, CATEGORY_FEATURES).classify(examples)
    return scored.select("example_id", "score_0", "score_1", "odds", "prediction")


def naive_bayes_choose_threshold(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the leave-one-out confusion matrix for naive Bayes at each decision threshold."""
    examples = load(spark, data, "category_examples")
    return evaluate_thresholds(
        NaiveBayes.fit(examples, CATEGORY_FEATURES).leave_one_out(examples)
    )


def classify_given_examples(
    spark: SparkSession,
    data: DataLocation,
    examples: Sequence[tuple[str, str]] = KNOWN_EXAMPLES,
) -> DataFrame:
    """Classify user-supplied examples with k-NN, radius neighbors or naive Bayes.

    Each example pairs a model name from ``EXAMPLE_MODELS`` with ``;``-delimited features. Only the
    training tables for the requested models are read.
    """

    def classify(model: str) -> DataFrame:
        model_examples = sorted(
            {example for name, example in examples if name == model}
        )
        if model == "naive_bayes":
            training = load(spark, data, "category_examples")
            return classify_categories(training, model_examples, CATEGORY_FEATURES)
        if model == "radius":
            points = load(spark, data, "labeled_points", "label_last")
            return classify_vectors(points, model_examples, voting.classify_by_radius)
        points = load(spark, data, "labeled_points")
        return classify_vectors(points, model_examples, voting.classify_by_neighbors)

    models = sorted({name for name, _ in examples})
    if not models or not set(models) <= set(EXAMPLE_MODELS):
        raise ValueError(
            f"Give at least one example, each for one of {', '.join(EXAMPLE_MODELS)}."
        )
    results = (
        classify(model).select(lit(model).alias("model"), "*") for model in models
    )
    return reduce(DataFrame.union, results)


def rain_tomorrow_bayes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate the probability that tomorrow is wet, given the month and whether today is wet."""
    return weather.rain_outlook(load(spark, data, "precipitation_readings"))


def logistic_fit(
    spark: SparkSession,
    data: DataLocation,
    width: int = 4,
    step: float = 1.0,
    passes: int = 10,
    seed: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Fit logistic regression weights with ``passes`` iterations of batch gradient descent.

    Gradients are summed over all points. Weights start at zero unless a ``seed`` is given.
    """
    initial_weights = linear.starting_weights(width, seed)
    weights = linear.descend(
        _load_signed_points(spark, data, width),
        linear.logistic(),
        initial_weights,
        step,
        passes,
    )
    return saved.save(saved.weights_to_df(spark, weights), output)


def logistic_train_and_score(
    spark: SparkSession, data: DataLocation, width: int = 4
) -> DataFrame:
    """Train logistic regression to convergence and predict each point's probability of class 1."""
    fit = linear.train(
        _load_signed_points(spark, data, width), width, linear.logistic()
    )
    points = filter_valid_points(load(spark, data, "signed_points"), width)
    return linear.with_probabilities(points, fit.weights).drop(
        "class_label", "features"
    )


def frost_tomorrow_logistic(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Fit logistic regression weights for next-day frost from daily min and max temperature."""
    return weather.frost_warning(load(spark, data, "temperature_readings"))


def svm_fit(
    spark: SparkSession,
    data: DataLocation,
    width: int = 4,
    cost: float = 1.0,
    step: float | None = None,
    passes: int = 1000,
    seed: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Fit a linear support vector machine with squared hinge loss and return its weights.

    Raises an error if training does not converge within ``passes``. If ``step`` is given, runs that
    many passes of plain gradient descent instead. The model is saved to ``output`` if given.
    """
    points = _load_signed_points(spark, data, width)
    objective = linear.support_vector(cost)
    if step is None:
        weights = linear.train(points, width, objective, passes).weights
    else:
        initial_weights = linear.starting_weights(width, seed)
        weights = linear.descend(points, objective, initial_weights, step, passes)
    return saved.save(saved.weights_to_df(spark, weights), output)


def svm_predict(
    spark: SparkSession,
    data: DataLocation,
    weights: Sequence[float] | str = KNOWN_WEIGHTS,
) -> DataFrame:
    """Score every point with the given or saved weights, and flag points inside the margin."""
    if isinstance(weights, str):
        weights = saved.read_weights(spark, weights)
    points = filter_valid_points(load(spark, data, "signed_points"), len(weights))
    label = col("class_label")
    inside_margin = when(label.isin(*linear.SIGNS), label * col("score") < 1)
    scored = linear.with_scores(points, weights)
    return scored.select(
        "point_id", "score", "prediction", inside_margin.alias("inside_margin")
    )


def classify_point_files(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    weights: str | None = None,
    layout: PointLayout = "label_first",
    cost: float = 1.0,
) -> DataFrame:
    """Train a support vector machine on each raw training file, and classify the file's points.

    Label 1 is the positive class, and 0 or -1 is the negative class. Writes the ``accepted``,
    ``quarantine`` and ``weights`` tables under ``output``. Training is skipped if a path to saved
    ``weights`` is given.
    """
    output_dir = output or new_scratch_path(spark, "file-models")
    points = ingest_point_files(spark, data, output_dir, layout)
    if weights is None:
        signed_label = when(col("class_label") == 1, 1).otherwise(-1)
        labeled = points.filter("class_label IS NOT NULL").withColumn(
            "class_label", signed_label
        )
        fitted_models = grouped.train_groups(
            labeled, "file_name", linear.support_vector(cost)
        )
        write_table(fitted_models, weights := f"{output_dir}/weights")
    models = read_table(spark, weights, "file_name string, weights array<double>")
    return grouped.with_group_scores(points, models, "file_name").drop("features")


def linear_cross_validation(
    spark: SparkSession, data: DataLocation, width: int = 4, n_folds: int = 5
) -> DataFrame:
    """Compare logistic regression and the support vector machine by k-fold cross-validation."""
    models = {"logistic": linear.logistic(), "svm": linear.support_vector()}
    scores = linear.cross_validate(
        _load_signed_points(spark, data, width), width, models, n_folds
    )
    schema = "model string, fold int, n_test bigint, test_loss double, n_correct bigint"
    return create_small_dataframe(spark, scores, schema)


def classifier_leaderboard(
    spark: SparkSession, data: DataLocation, width: int = 5
) -> DataFrame:
    """Rank every classifier and hyperparameter setting by holdout accuracy."""
    ranked_candidates = selection.rank_candidates(
        _load_labeled_points(spark, data, width), width
    )
    rows = [(rank, *candidate) for rank, candidate in enumerate(ranked_candidates, 1)]
    schema = (
        "place int, model string, setting double, n_holdout bigint, accuracy double"
    )
    return create_small_dataframe(spark, rows, schema)


def classifier_selection(
    spark: SparkSession, data: DataLocation, width: int = 5
) -> DataFrame:
    """Tune four classifier types and classify the query points with the best model."""
    training = _load_labeled_points(spark, data, width)
    queries = _load_query_points(spark, data, width)
    return selection.classify_with_best(training, queries, width)


def _load_labeled_points(
    spark: SparkSession,
    data: DataLocation,
    width: int,
    layout: PointLayout = "label_first",
) -> DataFrame:
    return filter_valid_points(
        load(spark, data, "labeled_points", layout), width, voting.LABELS
    )


def _load_query_points(
    spark: SparkSession, data: DataLocation, width: int
) -> DataFrame:
    return filter_valid_points(load(spark, data, "query_points"), width)


def _load_signed_points(
    spark: SparkSession, data: DataLocation, width: int
) -> DataFrame:
    return filter_valid_points(load(spark, data, "signed_points"), width, linear.SIGNS)
