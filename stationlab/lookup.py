"""Skew-aware joins between detail rows and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from stationlab.functions.vectors import sum_columns
from stationlab.session import checkpoint_and_measure, get_shuffle_partitions

BROADCAST_THRESHOLD_BYTES = 128 * 2**20
# Fraction of rows sampled to detect skewed keys. Affects only partitioning, never the result.
KEY_SAMPLE_FRACTION = 0.01
# A stream cannot be sampled in advance, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 32


class LookupTable:
    """A table with few rows per key, checkpointed and sized once for joins with large inputs.

    If its estimated size is within ``BROADCAST_THRESHOLD_BYTES``, it is broadcast and the input is
    not shuffled. If it is larger, or broadcast joins are disabled, both sides are shuffled and each
    skewed input key is salted across a number of tasks proportional to its share of the rows.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        row_bytes = _estimate_variable_bytes(struct("*"), table.schema)
        self.table, size_bytes = checkpoint_and_measure(table, F.sum(row_bytes))
        self.is_empty = size_bytes == 0
        threshold = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        self.is_broadcast = (
            size_bytes <= BROADCAST_THRESHOLD_BYTES and not threshold.startswith("-")
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the table: ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot be joined as {how!r}.")
        if self.is_broadcast:
            return df.join(broadcast(self.table), self.keys, how)
        skewed_keys = None if df.isStreaming else _find_skewed_keys(df, self.keys)
        n_salts = (
            lit(STREAM_SALT_BUCKETS)
            if skewed_keys is None
            else coalesce("_salts", lit(1))
        )
        # Salt by input partition ID, which spreads even identical rows and is stable on retry.
        left = self._salted(df, skewed_keys, spark_partition_id() % n_salts)
        right = self._salted(
            self.table, skewed_keys, explode(sequence(lit(0), n_salts - 1))
        )
        return left.join(right.hint("merge"), [*self.keys, "_salt"], how).drop("_salt")

    def _salted(
        self, df: DataFrame, skewed_keys: DataFrame | None, salt: Column
    ) -> DataFrame:
        join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in self.keys]
        joined = (
            df
            if skewed_keys is None
            else df.join(broadcast(skewed_keys), join_condition, "left")
        )
        return joined.select(*df.columns, salt.alias("_salt"))


def _find_skewed_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys with more rows than an average shuffle partition, and their salt counts.

    There are always fewer such keys than partitions, so the result is safe to broadcast.
    """
    sampled = df.select(keys).sample(KEY_SAMPLE_FRACTION, seed=0).groupBy(keys).count()
    counts, total = checkpoint_and_measure(sampled, F.sum("count"))
    rows_per_partition = max(total / get_shuffle_partitions(df.sparkSession), 1)
    return counts.filter(col("count") > rows_per_partition).select(
        *(col(key).alias(f"_hot_{key}") for key in keys),
        ceil(col("count") / rows_per_partition).cast("int").alias("_salts"),
    )


def _estimate_variable_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in memory, excluding its fixed eight bytes in the row or array."""
    match data_type:
        case StringType() | BinaryType():
            size = octet_length(value)
        case StructType():
            field_sizes = (
                _estimate_variable_bytes(value[field.name], field.dataType)
                for field in data_type
            )
            size = sum_columns([lit(8 * (len(data_type) + 1)), *field_sizes])
        case ArrayType(elementType=NumericType()):
            size = 8 * array_size(value).cast("long")
        case ArrayType(elementType=element_type):
            size = aggregate(
                value,
                lit(0).cast("long"),
                lambda total, item: total
                + 8
                + _estimate_variable_bytes(item, element_type),
            )
        case _:
            size = lit(0)
    return coalesce(size, lit(0)).cast("long")
