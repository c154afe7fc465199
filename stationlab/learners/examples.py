"""Classify a few user-supplied examples, each a string of ``;``-delimited features.

Each result row contains the ``example``, the number of supporting training rows (``n_support``),
the class 1 vote share or probability (``share``), and the ``prediction``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from stationlab.learners.bayes import CLASSES, NaiveBayes
from stationlab.learners.points import filter_valid_points
from stationlab.session import create_small_dataframe
from stationlab.sources.delimited import SEPARATOR

# A classifier from ``voting`` that takes training points, queries and the vector width.
VoteFunction = Callable[[DataFrame, DataFrame, int], DataFrame]


def classify_vectors(
    points: DataFrame, examples: Sequence[str], vote: VoteFunction
) -> DataFrame:
    """Classify each example by voting over the labeled points with the same vector width."""
    rows = [
        (i, example, _parse_features(example)) for i, example in enumerate(examples)
    ]
    schema = "query_id bigint, example string, features array<double>"
    queries = create_small_dataframe(points.sparkSession, rows, schema)
    predictions_by_width = (
        vote(
            filter_valid_points(points, width, CLASSES),
            filter_valid_points(queries, width),
            width,
        )
        for width in {len(features) for _, _, features in rows}
    )
    scored = reduce(DataFrame.union, predictions_by_width).join(queries, "query_id")
    return scored.select(
        "example", col("n_points").alias("n_support"), "share", "prediction"
    )


def classify_categories(
    train_df: DataFrame, examples: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Score examples with naive Bayes. Support counts the training rows matching every feature."""
    rows = [(example, *example.split(SEPARATOR)) for example in examples]
    if invalid := [row[0] for row in rows if len(row) != len(features) + 1]:
        raise ValueError(
            f"The example {invalid[0]!r} does not have {len(features)} categories."
        )
    schema = ", ".join(f"{name} string" for name in ("example", *features))
    queries, features = create_small_dataframe(
        train_df.sparkSession, rows, schema
    ), list(features)
    labeled = train_df.filter(col("class_label").isin(*CLASSES))
    support = (
        labeled.join(broadcast(queries), features, "left_semi")
        .groupBy(features)
        .count()
    )
    scored = (
        NaiveBayes.fit(train_df, features)
        .classify(queries)
        .join(support, features, "left")
    )
    n_support = coalesce("count", lit(0)).alias("n_support")
    return scored.select(
        "example", n_support, col("probability").alias("share"), "prediction"
    )


def _parse_features(example: str) -> list[float]:
    features = [float(field) for field in example.split(SEPARATOR)]
    if not all(map(math.isfinite, features)):
        raise ValueError(f"The example {example!r} holds a number that is not finite.")
    return features
