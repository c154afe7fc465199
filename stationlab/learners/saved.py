"""Save and load fitted models as small tables. Parquet stores doubles without precision loss."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stationlab.learners.kmeans import Clustering
from stationlab.learners.mixture import Mixture
from stationlab.session import create_small_dataframe
from stationlab.sources.stored import read_table, write_table

WEIGHTS_SCHEMA = "dim int, weight double"
CENTRES_SCHEMA = "cluster int, dim int, centre double, n_points bigint"
MIXTURE_SCHEMA = (
    "component int, dim_i int, dim_j int, weight double, mean double, covariance double"
)


def weights_to_df(spark: SparkSession, weights: Sequence[float]) -> DataFrame:
    """Convert linear model weights to a DataFrame with one row per dimension."""
    return create_small_dataframe(spark, enumerate(weights), WEIGHTS_SCHEMA)


def centres_to_df(spark: SparkSession, model: Clustering | None) -> DataFrame:
    """Convert cluster centres to a DataFrame with one row per cluster and dimension."""
    entries = np.ndenumerate(model.centres) if model else []
    rows = [
        (cluster, dim, value, model.counts[cluster])
        for (cluster, dim), value in entries
    ]
    return create_small_dataframe(spark, rows, CENTRES_SCHEMA)


def mixture_to_df(spark: SparkSession, model: Mixture | None) -> DataFrame:
    """Convert a mixture to a DataFrame with one row per component and covariance entry."""
    entries = np.ndenumerate(model.covariances) if model else []
    rows = [
        (c, i, j, model.weights[c], model.means[c, i], value)
        for (c, i, j), value in entries
    ]
    return create_small_dataframe(spark, rows, MIXTURE_SCHEMA)


def save(model_df: DataFrame, folder: str | None) -> DataFrame:
    """Return the model table, first writing it to ``folder`` if set, overwriting any old model."""
    return write_table(model_df.coalesce(1), folder) if folder else model_df


def read_weights(spark: SparkSession, folder: str) -> np.ndarray:
    """Load linear model weights from a saved ``weights_to_df`` table."""
    return _entries_to_array(_entries(spark, folder, WEIGHTS_SCHEMA), "weight", "dim")


def read_centres(spark: SparkSession, folder: str) -> np.ndarray:
    """Load a saved ``centres_to_df`` table as a matrix with one centre per row."""
    return _entries_to_array(
        _entries(spark, folder, CENTRES_SCHEMA), "centre", "cluster", "dim"
    )


def read_mixture(spark: SparkSession, folder: str) -> Mixture:
    """Load a mixture from a saved ``mixture_to_df`` table."""
    entries = _entries(spark, folder, MIXTURE_SCHEMA)
    return Mixture(
        weights=_entries_to_array(entries, "weight", "component"),
        means=_entries_to_array(entries, "mean", "component", "dim_i"),
        covariances=_entries_to_array(
            entries, "covariance", "component", "dim_i", "dim_j"
        ),
    )


def _entries(spark: SparkSession, folder: str, schema: str) -> pa.Table:
    entries = read_table(spark, folder, schema).toArrow()
    if not entries.num_rows or any(column.null_count for column in entries.columns):
        raise ValueError(f"{folder} holds no model with the columns {schema}.")
    return entries


def _entries_to_array(
    entries: pa.Table, value_col: str, *index_cols: str
) -> np.ndarray:
    indices = tuple(entries[index_col].to_numpy() for index_col in index_cols)
    array = np.zeros([axis_indices.max() + 1 for axis_indices in indices])
    array[indices] = entries[value_col].to_numpy()
    return array
