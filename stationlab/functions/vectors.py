"""Arithmetic between an array column and model parameters.

Operations on short vectors are unrolled, which keeps them in whole-stage code generation. Longer
vectors use Spark's array functions to keep the query plan small. Both sum terms left to right.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    exp,
    get,
    lit,
    split,
    transform,
    zip_with,
)

from stationlab.functions import ColumnLike, as_column

MAX_UNROLLED_WIDTH = 16


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def vector_literal(values: Iterable[float]) -> Column:
    """A constant ``array<double>``, handed to the JVM in one call however long it is."""
    serialized = ",".join(repr(float(value)) for value in values)
    return split(lit(serialized), ",").cast("array<double>")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _sum_of_terms(
    vector: ColumnLike,
    values: Sequence[float],
    term_fn: Callable[[Column, Column], Column],
) -> Column:
    if len(values) <= MAX_UNROLLED_WIDTH:
        return sum_columns(
            term_fn(get(vector, i), lit(float(v))) for i, v in enumerate(values)
        )
    return _array_sum(zip_with(vector, vector_literal(values), term_fn))


def dot(vector: ColumnLike, weights: Sequence[float]) -> Column:
    """Return the dot product of a vector column and constant weights."""
    return _sum_of_terms(vector, weights, lambda x, weight: x * weight)


def squared_distance(vector: ColumnLike, centre: Sequence[float]) -> Column:
    """Return the squared Euclidean distance to a fixed point."""
    return _sum_of_terms(vector, centre, lambda x, c: F.pow(x - c, 2))


def subtract_vector(vector: ColumnLike, offset: Sequence[float]) -> Column:
    """Subtract a constant vector from a vector column, element-wise."""
    if len(offset) <= MAX_UNROLLED_WIDTH:
        return array(*(get(vector, i) - float(value) for i, value in enumerate(offset)))
    return zip_with(vector, vector_literal(offset), lambda x, value: x - value)


def transformed_squared_norm(
    matrix: Sequence[Sequence[float]], vector: ColumnLike
) -> Column:
    """Return the squared norm of ``matrix @ vector`` for a constant, invertible matrix."""
    if len(matrix) <= MAX_UNROLLED_WIDTH:
        rows = (
            [get(vector, i) * float(w) for i, w in enumerate(row) if w]
            for row in matrix
        )
        return sum_columns(F.pow(sum_columns(terms), 2) for terms in rows)
    transformed = transform(
        array(*map(vector_literal, matrix)),
        lambda row: _array_sum(zip_with(vector, row, lambda x, weight: x * weight)),
    )
    return _array_sum(transform(transformed, lambda value: value * value))


def sigmoid(score: ColumnLike) -> Column:
    """Return ``1 / (1 + exp(-score))``, which saturates at 0 or 1 for extreme scores."""
    return 1 / (1 + exp(-as_column(score)))
