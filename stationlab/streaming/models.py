"""Streaming forecasting, classification and clustering."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stationlab.forecasting.day import DayForecaster
from stationlab.forecasting.history import with_predictions
from stationlab.learners import kmeans
from stationlab.learners.bayes import NaiveBayes, count_categories
from stationlab.learners.seeding import sample_candidate_pool
from stationlab.session import create_small_dataframe
from stationlab.sources.revisions import VersionedTable
from stationlab.streaming.live_table import LiveTable, create_result_table


def forecast(readings: DataFrame, forecaster: DayForecaster, folder: str) -> LiveTable:
    """Maintain the kernel forecast for one location and date. State is just five sums per hour."""
    totals_table = VersionedTable(readings.sparkSession, f"{folder}/totals")
    table = create_result_table(readings, folder)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_totals = totals_table.read() if totals_table.exists() else None
        totals_table.replace(forecaster.totals(batch_df, previous_totals), batch_id)
        table.replace(with_predictions(totals_table.read()), batch_id)

    return LiveTable(readings, folder, table, apply_batch)


def naive_bayes_predictions(
    examples: DataFrame, training_df: DataFrame, features: Sequence[str], folder: str
) -> LiveTable:
    """Append a prediction for each unlabeled example exactly once.

    The model is trained on ``training_df`` on the first run and saved to ``folder/model``. A
    resumed run uses the saved model, even if the training table has changed since.
    """
    counts_table = VersionedTable(examples.sparkSession, f"{folder}/model")
    counts_table.replace(count_categories(training_df, features), revision=0)
    model = NaiveBayes(counts_table.read(), tuple(features))
    table = create_result_table(examples, folder)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = model.classify(batch_df)
        table.append(scored.select("example_id", "probability", "prediction"), batch_id)

    return LiveTable(
        examples.filter(col("class_label").isNull()), folder, table, apply_batch
    )


def cluster_centres(
    points: DataFrame,
    n_features: int,
    k: int,
    folder: str,
    decay: float = 1.0,
    seed: int = 1,
) -> LiveTable:
    """Run streaming k-means, maintaining the ``centre`` and point ``weight`` of each ``cluster``.

    Each point is read once and updates its nearest centre. Centres are initialized from the first
    points to arrive. A ``decay`` below 1 down-weights earlier batches to adapt to drift.
    """
    spark = points.sparkSession
    table = create_result_table(points, folder)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored = sorted(table.read().collect()) if table.exists() else []
        centres, weights = [row.centre for row in stored], [
            row.weight for row in stored
        ]
        if len(centres) < k:
            candidates = sample_candidate_pool(batch_df, n_features, k, seed)
            if n_new_centres := min(k - len(centres), len(candidates)):
                centres += kmeans.rehearse(candidates, n_new_centres, seed).tolist()
                weights += [0.0] * n_new_centres
        rows = []
        if centres:
            model = kmeans.Clustering(np.array(centres), np.array(weights))
            model = kmeans.update_streaming_kmeans(model, batch_df, decay)
            # Drop new centres with no assigned points; a later batch reinitializes them.
            retained_ids = [
                c for c in range(len(centres)) if c < len(stored) or model.counts[c] > 0
            ]
            rows = [
                (n, model.centres[c].tolist(), model.counts[c])
                for n, c in enumerate(retained_ids)
            ]
        schema = "cluster int, centre array<double>, weight double"
        table.replace(create_small_dataframe(spark, rows, schema).coalesce(1), batch_id)

    return LiveTable(points, folder, table, apply_batch)
