"""Column expressions using Spark built-in functions, plus executor-side array helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Wrap an expression so Spark evaluates it only once per row.

    Spark inlines an ordinary expression into every downstream filter and join key that uses it,
    but never inlines generator output. A ``select`` may contain only one such column.
    """
    return explode(array(value))
