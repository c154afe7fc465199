"""Train one linear model per group, for any number of groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    signum,
    size,
    sort_array,
    struct,
    zip_with,
)

from stationlab.functions.matrices import as_matrix
from stationlab.learners import linear
from stationlab.learners.progress import NotConverged
from stationlab.lookup import LookupTable
from stationlab.session import checkpoint

# Groups with up to this many feature values train in a single task. Larger ones stay distributed.
MAX_GROUP_VALUES = 2**22
STATE_SCHEMA = """
    group string, weights array<double>, best_weights array<double>, best_value double,
    converged boolean
"""


def train_groups(
    points: DataFrame,
    key: str,
    objective: linear.Objective,
    max_values: int = MAX_GROUP_VALUES,
) -> DataFrame:
    """Fit the optimal ``weights`` for each value of the string column ``key``.

    Points must have a ``class_label`` of -1 or 1, and ``features`` of equal width within a group.
    Small and large groups take the same Newton steps; large groups share each pass over the data.
    """
    points = points.select(
        col(key).alias("group"), linear.signed_features().alias("signed")
    )
    sizes = points.groupBy("group", size("signed").alias("width")).agg(
        count("*").alias("n")
    )
    large_groups = LookupTable(
        sizes.filter(col("width") * col("n") > max_values), ["group"]
    )

    def train_small_group(group: pa.Table) -> pa.Table:
        features = as_matrix(group["signed"], len(group["signed"][0]))
        basis = None
        if len(features) < features.shape[1]:
            # The optimum lies in the span of the points, so solve in that smaller subspace.
            basis = np.linalg.qr(features.T).Q
            features = features @ basis
        fit = linear.Fit(objective, features.shape[1])
        for _ in range(linear.MAX_PASSES):
            fit.advance_by(linear.loss_sums(features, objective, fit.weights))
            if fit.converged:
                weights = fit.weights if basis is None else basis @ fit.weights
                return pa.table({"group": group["group"][:1], "weights": [weights]})
        raise NotConverged(linear.MAX_PASSES)

    models = large_groups.join(points, "left_anti").groupBy("group")
    models = models.applyInArrow(
        train_small_group, "group string, weights array<double>"
    )
    if not large_groups.is_empty:
        large_group_points = checkpoint(large_groups.join(points, "left_semi"))
        models = models.union(
            _train_distributed(large_group_points, large_groups.table, objective)
        )
    return models.withColumnRenamed("group", key)


def with_group_scores(points: DataFrame, models: DataFrame, key: str) -> DataFrame:
    """Add each point's ``score`` from its group's model, and the score's sign as ``prediction``.

    Points whose group has no model of matching width are dropped.
    """
    joined = (
        LookupTable(models, [key])
        .join(points)
        .filter(size("features") == size("weights"))
    )
    products = zip_with("features", "weights", lambda x, weight: x * weight)
    scored = joined.withColumn(
        "score", aggregate(products, lit(0.0), lambda acc, x: acc + x)
    )
    prediction = signum("score").try_cast("int").alias("prediction")
    return scored.select(*points.columns, "score", prediction)


def _train_distributed(
    points: DataFrame, widths: DataFrame, objective: linear.Objective
) -> DataFrame:
    """Train large groups across partitions.

    Each pass joins unconverged models to their points, aggregates the loss sums and takes a step.
    """

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in pc.unique(batch["group"]):
                rows = batch.filter(pc.equal(batch["group"], group))
                weights = rows["weights"][0].values.to_numpy()
                sums = linear.loss_sums(
                    as_matrix(rows["signed"], len(weights)), objective, weights
                )
                yield pa.record_batch({"group": rows["group"][:1], "sums": [sums]})

    def update_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for state in (row for batch in batches for row in batch.to_pylist()):
            fit = linear.Fit(objective, len(state["weights"]))
            fit.weights, fit.best_weights = np.array(
                [state["weights"], state["best_weights"]]
            )
            fit.best_value = state["best_value"]
            fit.advance_by(np.array(state["sums"]))
            values = (
                state["group"],
                fit.weights,
                fit.best_weights,
                fit.best_value,
                fit.converged,
            )
            yield pa.record_batch([[value] for value in values], names=state_cols)

    zeros = array_repeat(lit(0.0), col("width"))
    state_cols = ["group", "weights", "best_weights", "best_value", "converged"]
    states = widths.select("group", zeros, zeros, lit(np.inf), lit(False)).toDF(
        *state_cols
    )
    ordered_totals = sort_array(collect_list(struct("pos", "total")))["total"]
    for _ in range(linear.MAX_PASSES + 1):
        active = LookupTable(
            states.filter("NOT converged").select("group", "weights"), ["group"]
        )
        if active.is_empty:
            return states.select("group", "weights")
        partials = active.join(points).mapInArrow(
            sum_losses, "group string, sums array<double>"
        )
        sums = partials.select("group", posexplode("sums")).groupBy("group", "pos")
        sums = sums.agg(F.sum("col").alias("total")).groupBy("group")
        sums = sums.agg(ordered_totals.alias("sums"))
        updated_states = states.join(sums, "group").mapInArrow(
            update_states, STATE_SCHEMA
        )
        states = checkpoint(updated_states.union(states.filter("converged")))
    raise NotConverged(linear.MAX_PASSES)
