"""Parsers for delivered lines. Malformed lines are expected, so they are quarantined, not fatal."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    lit,
    max_by,
    nullif,
    size,
    struct,
    substring_index,
    try_element_at,
    when,
)

from stationlab.functions import evaluate_once
from stationlab.functions.validity import all_finite, is_full_match
from stationlab.lookup import LookupTable
from stationlab.sources.delimited import split_fields, split_words

FEEDS = ("temperature", "precipitation")

# Field patterns for a reading line, in order. Fields are not trimmed or unquoted; year 0 is invalid.
STATION_PATTERN = "[0-9]{1,18}"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
VALUE_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
READING_PATTERN = (
    f"{STATION_PATTERN};{DATE_PATTERN};{TIME_PATTERN};{VALUE_PATTERN};[^;]*"
)
ERROR_TYPES = ("shape", "station", "date", "time", "value")

# Training line patterns by layout. Possessive quantifiers match any width without recursion.
LABEL_PATTERN = " *(?:-1|0|1) *"
FEATURE_PATTERN = r" *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? *"
POINT_PATTERNS = {
    "unlabeled": f"{FEATURE_PATTERN}(?:;{FEATURE_PATTERN})*+",
    "label_first": f"{LABEL_PATTERN}(?:;{FEATURE_PATTERN})++",
    "label_last": f"(?:{FEATURE_PATTERN};)++{LABEL_PATTERN}",
}

QUARANTINE_COLUMNS = ["line_id", "file_name", "raw_line", "fault"]


class ParsedLines(NamedTuple):
    """Accepted and rejected lines. Each input line appears in exactly one of the two."""

    accepted: DataFrame
    rejected: DataFrame


def _first_validation_error() -> Column:
    """Return the first validation error for a reading line, or null if it is valid."""
    fields = split_fields("raw_line")
    station, date, time, value = (get(fields, index) for index in range(4))
    return (
        when(_is_valid_reading(), None)
        .when(size(fields) != 5, "shape")
        .when(~is_full_match(station, STATION_PATTERN), "station")
        .when(
            ~is_full_match(date, DATE_PATTERN) | date.try_cast("date").isNull(), "date"
        )
        .when(~is_full_match(time, TIME_PATTERN), "time")
        .when(~is_full_match(value, VALUE_PATTERN), "value")
    )


def _is_valid_reading() -> Column:
    """Validate a line with one regex match and one date cast, the fast path for nearly all lines."""
    date = substring_index(substring_index("raw_line", ";", 2), ";", -1).try_cast(
        "date"
    )
    return when(is_full_match("raw_line", READING_PATTERN), date.isNotNull()).otherwise(
        False
    )


def parse_reading_lines(lines: DataFrame) -> ParsedLines:
    """Parse valid lines from known feeds into typed columns; reject the rest with an error type."""
    is_valid = coalesce(col("feed").isin(*FEEDS) & _is_valid_reading(), lit(False))
    station, date, time, value, quality = (get("fields", index) for index in range(5))
    accepted_df = (
        lines.filter(is_valid)
        .withColumn("fields", evaluate_once(split_fields("raw_line")))
        .select(
            "line_id",
            "feed",
            "received_at",
            station.try_cast("long").alias("station"),
            date.try_cast("date").alias("obs_date"),
            time.alias("obs_time"),
            concat_ws(" ", date, time).try_cast("timestamp_ntz").alias("observed_at"),
            value.try_cast("double").alias("reading_value"),
            nullif(quality, lit("")).alias("quality"),
        )
    )
    error_type = coalesce(_first_validation_error(), lit("feed"))
    rejected_df = (
        lines.filter(~is_valid)
        .withColumn("fault", error_type)
        .select(QUARANTINE_COLUMNS)
    )
    return ParsedLines(accepted_df, rejected_df)


def check_reading_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by error type. A file is accepted only if it has no errors."""
    error_type = col("fault")
    return (
        lines.withColumn("fault", _first_validation_error())
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            *(
                count_if(error_type == name).alias(f"n_bad_{name}")
                for name in ERROR_TYPES
            ),
            F.min(when(error_type.isNotNull(), col("line_id"))).alias("first_bad_line"),
            (count(error_type) == 0).alias("accepted"),
        )
    )


def parse_point_lines(lines: DataFrame) -> ParsedLines:
    """Parse the numeric layouts into vectors, accepting those with their file's most common width."""
    layout = col("layout")
    numbers = col("numbers")
    is_well_formed = coalesce(
        *(
            when(layout == name, is_full_match("raw_line", pattern))
            for name, pattern in POINT_PATTERNS.items()
        )
    )
    numeric_fields = split_fields("raw_line").cast("array<double>")
    is_label_first = layout == "label_first"
    is_label_last = layout == "label_last"
    label = when(is_label_first, get(numbers, 0)).when(
        is_label_last, try_element_at(numbers, lit(-1))
    )
    width = size(numbers) - (is_label_first | is_label_last).cast("int")
    parsed_df = (
        lines.filter(layout.isin(*POINT_PATTERNS))
        .withColumn("numbers", evaluate_once(when(is_well_formed, numeric_fields)))
        .withColumn("width", when(all_finite(numbers), width))
    )
    file_widths = (
        parsed_df.groupBy("file_name", "width")
        .agg(count("width").alias("lines"))
        .groupBy("file_name")
        .agg(max_by("width", struct("lines", -col("width"))).alias("file_width"))
    )
    error_type = when(col("width").isNull(), "value").when(
        expr("width != file_width"), "width"
    )
    validated_df = (
        LookupTable(file_widths, ["file_name"])
        .join(parsed_df, "left")
        .withColumn("fault", error_type)
    )
    accepted_df = validated_df.filter("fault IS NULL").select(
        "line_id",
        "file_name",
        label.cast("int").alias("class_label"),
        F.slice(numbers, 1 + is_label_first.cast("int"), col("width")).alias(
            "features"
        ),
    )
    return ParsedLines(
        accepted_df, validated_df.filter("fault IS NOT NULL").select(QUARANTINE_COLUMNS)
    )


def parse_category_lines(lines: DataFrame) -> ParsedLines:
    """Parse whitespace-delimited lines of two categorical features and a class label of 0 or 1."""
    feature_a, feature_b, label = (get("fields", index) for index in range(3))
    error_type = when(~size("fields").eqNullSafe(3), "shape").when(
        ~label.isin("0", "1"), "label"
    )
    validated_df = (
        lines.filter(col("layout") == "categories")
        .withColumn("fields", evaluate_once(split_words("raw_line")))
        .withColumn("fault", error_type)
    )
    accepted_df = validated_df.filter("fault IS NULL").select(
        "line_id",
        "file_name",
        feature_a.alias("feature_a"),
        feature_b.alias("feature_b"),
        label.try_cast("int").alias("class_label"),
    )
    return ParsedLines(
        accepted_df, validated_df.filter("fault IS NOT NULL").select(QUARANTINE_COLUMNS)
    )
