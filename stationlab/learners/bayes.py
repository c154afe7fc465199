"""Binary naive Bayes over categorical features, without smoothing.

The model is a table of counts. It grows with feature cardinality, so it is joined to the
examples rather than collected to the driver.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    try_multiply,
    when,
)

from stationlab.lookup import LookupTable
from stationlab.session import checkpoint, create_small_dataframe

CLASSES = (0, 1)


def count_categories(
    examples: DataFrame, features: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Count examples of each class per ``feature`` and ``category``, as ``n_0`` and ``n_1``.

    Only rows with a ``class_label`` of 0 or 1 and no null features are counted. Counts are
    weighted by ``weight`` if it is given.
    """
    label = col("class_label")
    pairs = (
        struct(lit(name).alias("feature"), col(name).cast("string").alias("category"))
        for name in features
    )
    return (
        _drop_null_features(examples, features)
        .filter(label.isin(*CLASSES))
        .select(
            label,
            lit(1 if weight is None else weight).alias("n"),
            inline(array(*pairs)),
        )
        .groupBy("feature", "category")
        .agg(
            *(
                F.sum(when(label == c, col("n")).otherwise(0)).alias(f"n_{c}")
                for c in CLASSES
            )
        )
    )


@dataclass(frozen=True)
class NaiveBayes:
    """A naive Bayes model backed by the materialized output of ``count_categories``."""

    counts: DataFrame
    features: tuple[str, ...]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], weight: Column | None = None
    ) -> NaiveBayes:
        """Fit the model in one pass over the examples."""
        return cls(
            checkpoint(count_categories(examples, features, weight)), tuple(features)
        )

    @cached_property
    def class_sizes(self) -> list[int]:
        """The number of training examples in each class."""
        feature_counts = self.counts.filter(col("feature") == self.features[0])
        return [
            n or 0
            for n in feature_counts.agg(*(F.sum(f"n_{c}") for c in CLASSES)).first()
        ]

    def to_frame(self) -> DataFrame:
        """Return ``prior`` and ``likelihood`` for each observed (class, feature, category)."""
        class_stats = (
            struct(
                lit(c).alias("class_label"),
                col(f"n_{c}").alias("n_examples"),
                lit(self._prior(c)).alias("prior"),
                self._share(col(f"n_{c}"), c).alias("likelihood"),
            )
            for c in CLASSES
        )
        return (
            self.counts.select("feature", "category", inline(array(*class_stats)))
            .filter(col("n_examples") > 0)
            .select(
                "class_label",
                "feature",
                "category",
                "n_examples",
                "prior",
                "likelihood",
            )
        )

    def classify(self, examples: DataFrame) -> DataFrame:
        """Score the examples that have no null features.

        Adds ``score_0``, ``score_1``, their ratio ``odds``, class 1's ``probability``, and the
        ``prediction``, which is 1 on a tie and null if both scores are 0.
        """
        joined, counts = self._with_counts(examples)
        scores = {
            f"score_{c}": reduce(
                operator.mul,
                (self._share(n, c) for n in counts[c]),
                lit(self._prior(c)),
            )
            for c in CLASSES
        }
        score_0 = col("score_0")
        score_1 = col("score_1")
        is_positive = (score_1 >= score_0) | self._exact_tie(counts)
        return joined.withColumns(scores).select(
            *examples.columns,
            score_0,
            score_1,
            try_divide(score_0, score_1).alias("odds"),
            try_divide(score_1, score_0 + score_1).alias("probability"),
            when(score_0 + score_1 > 0, is_positive.cast("int")).alias("prediction"),
        )

    def leave_one_out(self, train_df: DataFrame) -> DataFrame:
        """Score the model's training rows with leave-one-out cross-validation.

        Duplicate rows are scored once and returned with their ``count``. Holding out a row only
        decrements its own counts, so no refit is needed. ``probability`` is null if both scores
        are 0.
        """
        label = col("class_label")
        row_counts = (
            train_df.filter(label.isin(*CLASSES)).groupBy(*self.features, label).count()
        )
        joined, counts = self._with_counts(row_counts)
        scores = []
        for c in CLASSES:
            held_out = (label == c).cast("long")
            class_size = self.class_sizes[c] - held_out
            likelihoods = (
                (n - held_out) / greatest(class_size, lit(1)) for n in counts[c]
            )
            scores.append(reduce(operator.mul, likelihoods, class_size))
        probability = try_divide(scores[1], scores[0] + scores[1])
        return joined.select(*row_counts.columns, probability.alias("probability"))

    def _with_counts(self, examples: DataFrame) -> tuple[DataFrame, list[list[Column]]]:
        """Join examples with no null features to the model's counts.

        Returns the joined DataFrame and the count columns, indexed by class and feature.
        """
        joined = _drop_null_features(examples, self.features)
        for name, lookup in self._lookups.items():
            with_join_key = joined.withColumn("category", col(name).cast("string"))
            joined = lookup.join(with_join_key, "left")
        return joined, [
            [coalesce(f"n_{c}_{name}", lit(0)) for name in self.features]
            for c in CLASSES
        ]

    @cached_property
    def _lookups(self) -> dict[str, LookupTable]:
        return {
            name: LookupTable(
                self.counts.filter(col("feature") == name).select(
                    "category", *(col(f"n_{c}").alias(f"n_{c}_{name}") for c in CLASSES)
                ),
                ["category"],
            )
            for name in self.features
        }

    def _prior(self, label: int) -> float:
        return self.class_sizes[label] / max(sum(self.class_sizes), 1)

    def _share(self, count: Column, label: int) -> Column:
        return count / max(self.class_sizes[label], 1)

    def _exact_tie(self, counts: list[list[Column]]) -> Column:
        """Detect ties hidden by floating-point error by comparing scores as exact fractions."""
        cross_products = []
        for c in CLASSES:
            factors = counts[c] + [lit(self.class_sizes[1 - c])] * (
                len(self.features) - 1
            )
            cross_products.append(
                reduce(try_multiply, (n.cast("decimal(38)") for n in factors))
            )
        is_close = col("score_0") - col("score_1") < col("score_0") * 1e-12
        return when(
            is_close & (cross_products[0] == cross_products[1]), True
        ).otherwise(False)


def evaluate_thresholds(scored: DataFrame) -> DataFrame:
    """Compute the ``leave_one_out`` confusion matrix at each ``threshold_pct`` from 0 to 100.

    A row is predicted 1 if its probability, rounded to nine decimals, is at least the threshold.
    ``best`` marks the most accurate threshold, the lowest on a tie. Only the counts per class
    and one-percent probability bucket are collected.
    """
    bucket = floor(col("probability").cast("decimal(10, 9)") * 100)
    counts = scored.groupBy("class_label", bucket).sum("count").collect()
    histogram = [
        (label, percent, n) for label, percent, n in counts if percent is not None
    ]
    n_undecided = sum(n for _, percent, n in counts if percent is None)

    def count_cell(threshold: int, actual: int, predicted: int) -> int:
        return sum(
            n for c, pct, n in histogram if (c, pct >= threshold) == (actual, predicted)
        )

    thresholds = range(101)
    best = max(thresholds, key=lambda t: count_cell(t, 1, 1) + count_cell(t, 0, 0))
    cells = ((1, 1), (0, 1), (0, 0), (1, 0))
    rows = [
        (t, *(count_cell(t, *c) for c in cells), n_undecided, t == best)
        for t in thresholds
    ]
    schema = (
        "threshold_pct int, n_true_pos bigint, n_false_pos bigint, n_true_neg bigint,"
        " n_false_neg bigint, n_undecided bigint, best boolean"
    )
    return create_small_dataframe(scored.sparkSession, rows, schema)


def _drop_null_features(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    return examples.filter(
        reduce(operator.and_, (col(name).isNotNull() for name in features))
    )
