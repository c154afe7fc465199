"""Strict readers for headerless, unquoted text files.

An empty field is null. A line with the wrong number of fields, or with a malformed number or
date, fails the job with an error that identifies the file and the line. Spark's CSV reader is not
strict enough, since it only validates the columns and rows that a query needs.

For files that are expected to contain malformed lines, see ``stationlab.sources.deliveries``.
"""

from __future__ import annotations

import operator
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    format_string,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, StringType, StructType

from stationlab.functions import ColumnLike
from stationlab.functions.validity import is_full_match
from stationlab.lookup import LookupTable
from stationlab.session import new_scratch_path

SEPARATOR = ";"
PointLayout = Literal["unlabeled", "label_first", "label_last"]

# Fields must match these in full. Spark's casts alone would accept 68F, 0x1p4 or "2010-07-04 x".
INTEGER_PATTERN = "[+-]?[0-9]+"
NUMBER_PATTERN = (
    r"(?i:[+-]?(?:(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf|infinity|nan))"
)
DATE_PATTERN = "(?:[0-9]{4}|[+-][0-9]{4,7})-[0-9]{2}-[0-9]{2}"


def split_fields(line: ColumnLike) -> Column:
    """Split a line on ``;``, preserving empty fields."""
    return split(line, SEPARATOR)


def split_words(line: ColumnLike) -> Column:
    """Split a line into non-empty tokens on ASCII whitespace."""
    return regexp_extract_all(line, lit(r"[^ \t\n\x0B\f\r]+"), 0)


def join_fields(*columns: str) -> Column:
    """Concatenate columns into a ``;``-delimited line, writing nulls as empty fields."""
    fields = (coalesce(col(name).cast("string"), lit("")) for name in columns)
    return concat_ws(SEPARATOR, *fields)


def with_line_numbers(lines: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based line number that runs across all files in path order.

    Lines get sequential IDs within their file split, and only one row per split is sorted to
    compute the split offsets. The lines are materialized first, since two scans of the same files
    may split them differently when executors are added or removed.
    """
    spark = lines.sparkSession
    scratch_dir = new_scratch_path(lines.sparkSession, "lines")
    indexed_df = lines.select(
        "value",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_serial"),
    )
    indexed_df.write.parquet(scratch_dir)
    materialized_df = spark.read.schema(indexed_df.schema).parquet(scratch_dir)
    preceding_splits = Window.orderBy("_file", "_split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        materialized_df.groupBy("_file", "_split")
        .agg(count("*").alias("lines"), F.min("_serial").alias("first"))
        .withColumn("earlier", coalesce(F.sum("lines").over(preceding_splits), lit(0)))
        .select("_file", "_split", (col("earlier") + 1 - col("first")).alias("_offset"))
    )
    line_number = (col("_serial") + col("_offset")).alias(output_col)
    metadata = struct(col("_file").alias("file_path")).alias("_metadata")
    return (
        LookupTable(offsets, ["_file", "_split"])
        .join(materialized_df)
        .select(line_number, "value", metadata)
    )


def parse_records(
    lines: DataFrame,
    schema: str,
    fields: Column | None = None,
    ignore_extra: bool = False,
) -> DataFrame:
    """Parse lines from a batch or streaming text source into the columns of ``schema``."""
    struct_type = StructType.fromDDL(schema)
    field_count = size("_fields")
    checks = [
        (
            field_count >= len(struct_type)
            if ignore_extra
            else field_count == len(struct_type)
        )
    ]
    column_exprs = {}
    for index, field in enumerate(struct_type):
        raw_value = nullif(get("_fields", index), lit(""))
        column_exprs[field.name] = _try_cast_field(raw_value, field.dataType)
        checks.append(raw_value.isNull() | col(field.name).isNotNull())
    split_df = lines.withColumn(
        "_fields", split_fields("value") if fields is None else fields
    )
    return _select_parsed_or_fail(
        lines,
        split_df.withColumns(column_exprs),
        reduce(operator.and_, checks),
        struct_type.names,
    )


def parse_points(lines: DataFrame, layout: PointLayout) -> DataFrame:
    """Parse numeric lines into ``features`` and, for labeled layouts, ``class_label``."""
    raw_values = transform(
        split_fields("value"), lambda field: nullif(trim(field), lit(""))
    )
    numbers = col("_numbers")
    is_valid = size(array_compact(numbers)) == size(array_compact("_texts"))
    column_exprs = {"features": numbers}
    if layout != "unlabeled":
        label_index, features_start = {"label_first": (1, 2), "label_last": (-1, 1)}[
            layout
        ]
        label = element_at(numbers, label_index)
        is_valid &= label.eqNullSafe(label.try_cast("int"))
        column_exprs = {
            "class_label": label.try_cast("int"),
            "features": F.slice(numbers, features_start, size(numbers) - 1),
        }
    parsed_df = (
        lines.withColumn("_texts", raw_values)
        .withColumn(
            "_numbers",
            transform(
                "_texts", lambda raw_value: _try_cast_field(raw_value, DoubleType())
            ),
        )
        .withColumns(column_exprs)
    )
    return _select_parsed_or_fail(lines, parsed_df, is_valid, list(column_exprs))


def _try_cast_field(raw_value: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is malformed."""
    if isinstance(data_type, StringType):
        return raw_value
    patterns = {DateType(): DATE_PATTERN, DoubleType(): NUMBER_PATTERN}
    pattern = patterns.get(data_type, INTEGER_PATTERN)
    return when(is_full_match(raw_value, rf"\s*{pattern}\s*"), raw_value).try_cast(
        data_type
    )


def _select_parsed_or_fail(
    lines: DataFrame, parsed_df: DataFrame, is_valid: Column, columns: list[str]
) -> DataFrame:
    """Select the parsed columns, with validation that column pruning and filters cannot skip.

    Spark evaluates a generator's argument for every row, regardless of which outputs are used.
    """
    error_message = format_string(
        "Unreadable line in %s: '%s'", "_metadata.file_path", "value"
    )
    record = when(is_valid, array(struct(*columns))).otherwise(
        raise_error(error_message)
    )
    passthrough_cols = [
        name for name in lines.columns if name not in ("value", "_metadata")
    ]
    return parsed_df.select(*passthrough_cols, inline(record))
