"""A document quality classifier using boosted trees on whole-text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from stationlab.llm.batches import Columns, to_list_array, map_slices
from stationlab.llm.boosting import BoostingParams, Forest, fit_boosted_trees
from stationlab.llm.documents import select_id_and_text
from stationlab.llm.statistics import compute_text_statistics
from stationlab.operators.sampling import uniform_hash
from stationlab.session import checkpoint_and_measure

MAX_EXAMPLES = 50_000
MIN_QUALITY_SCORE = 0.5


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    most_examples: int = MAX_EXAMPLES,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier to predict ``quality`` from text, joining ``labels`` on ``doc_id``.

    At most ``most_examples`` labelled documents are sampled by id hash, which bounds both the
    broadcast labels and the collected features. Labels other than 0 and 1, null ids and duplicate
    rows are ignored. The model does not depend on row order or partitioning.
    """
    docs = select_id_and_text(docs)
    valid_labels = labels.filter(col("quality").isin(0, 1))
    valid_labels = valid_labels.select("doc_id", col("quality").cast("int")).distinct()
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    valid_labels, count = checkpoint_and_measure(valid_labels, F.count("*"))
    sort_keys = [uniform_hash(0, "doc_id"), "quality"]
    # The top-k merge runs in a single task, so first drop rows that hash too high to be sampled.
    candidates_df = valid_labels.filter(
        uniform_hash(0, "doc_id") * count < 2 * most_examples + 100
    )
    sampled_df = docs.join(
        broadcast(candidates_df.orderBy(sort_keys).limit(most_examples)), "doc_id"
    )

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features = _extract_features(batch["text"])
        offsets = np.arange(len(features) + 1) * features.shape[1]
        return (
            batch["doc_id"],
            batch["quality"],
            to_list_array(features.ravel(), offsets),
        )

    features_df = map_slices(
        sampled_df, featurize_batch, "doc_id long, quality int, features array<float>"
    )
    examples = (
        features_df.distinct()
        .orderBy(*sort_keys, "features")
        .limit(most_examples)
        .toArrow()
    )
    features = examples["features"].combine_chunks().flatten().to_numpy().astype(float)
    num_features = _extract_features(pa.array([""])).shape[1]
    return fit_boosted_trees(
        features.reshape(-1, num_features), examples["quality"].to_numpy(), boosting
    )


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5).

    Null text is scored as empty, and texts are never truncated. Duplicate rows and null ids each
    get a result, other columns are dropped, and empty input produces empty output.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], forest.probabilities(_extract_features(batch["text"]))

    scored_df = map_slices(
        select_id_and_text(docs), score_batch, "doc_id long, score double"
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def remove_low_quality(
    docs: DataFrame, forest: Forest, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, preserving all columns."""

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        return batch.filter(
            forest.probabilities(_extract_features(batch["text"])) >= min_score
        ).columns

    # Use placeholder names because Spark cannot pass every valid column name to Python.
    safe_names = (
        name if name == "text" else f"column_{n}" for n, name in enumerate(docs.columns)
    )
    return map_slices(docs.toDF(*safe_names), filter_batch, docs.schema)


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float32
    )
