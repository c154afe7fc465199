"""Upsert new, late-arriving and corrected deliveries into the archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    pmod,
    struct,
    trunc,
    xxhash64,
)

from stationlab.functions.dates import year_and_month
from stationlab.functions.validity import finite_or_null
from stationlab.lookup import LookupTable
from stationlab.operators.readings import filter_valid_station_readings
from stationlab.session import checkpoint

READING_KEY = ("station", "obs_date", "obs_time")
MONTH_KEY = ("station", "year", "month")
# Deduplication keeps the record that sorts last by these columns.
DELIVERY_ORDER = ("received_at", "line_id")
# Station-months are hashed into this many buckets to bound the broadcast of affected months.
MONTH_HASH_BUCKETS = 2**22


def get_latest_deliveries(
    deliveries: DataFrame, keys: Sequence[str] = READING_KEY
) -> DataFrame:
    """Return the latest record per key. Partial aggregation deduplicates before the shuffle."""
    value_columns = [name for name in deliveries.columns if name not in keys]
    latest_record = max_by(struct(*value_columns), struct(*DELIVERY_ORDER))
    return (
        deliveries.groupBy(*keys)
        .agg(latest_record.alias("winner"))
        .select(*keys, "winner.*")
    )


def _get_latest_feed_records(deliveries: DataFrame, feed: str) -> DataFrame:
    """Return a feed's latest records in the archive schema; ``feed`` names the value column."""
    latest_records = get_latest_deliveries(deliveries.filter(col("feed") == feed))
    return latest_records.select(
        *READING_KEY, col("reading_value").alias(feed), "quality"
    )


def merge_deliveries(archive: DataFrame, deliveries: DataFrame, feed: str) -> DataFrame:
    """Upsert the latest delivered records into the archive, replacing all rows with the same key.

    ``origin`` labels each row as ``kept``, ``updated`` or ``inserted``. Only rows in affected
    station-months are matched against the deliveries, in a single join; the rest are not shuffled.
    """
    updates = checkpoint(_get_latest_feed_records(deliveries, feed))
    archive = archive.select(updates.columns)
    buckets = broadcast(updates.select(_month_bucket().alias("slot")).distinct())
    unaffected, affected = (
        archive.join(buckets, _month_bucket() == col("slot"), how)
        for how in ("anti", "semi")
    )
    keys = LookupTable(
        updates.select(*READING_KEY, lit("updated").alias("origin")), READING_KEY
    )
    joined = checkpoint(keys.join(affected, "left"))
    unchanged = unaffected.unionByName(joined.filter("origin IS NULL").drop("origin"))
    matched_keys = (
        joined.filter("origin IS NOT NULL").select(*READING_KEY, "origin").distinct()
    )
    upserts = updates.join(matched_keys, list(READING_KEY), "left").fillna(
        {"origin": "inserted"}
    )
    return unchanged.withColumn("origin", lit("kept")).unionByName(upserts)


def _month_bucket() -> Column:
    return pmod(
        xxhash64("station", trunc("obs_date", "month")), lit(MONTH_HASH_BUCKETS)
    )


def recompute_monthly_totals(archive: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the precipitation ``total`` of each affected station-month after all deliveries.

    Totals are fully recomputed rather than adjusted, so applying a delivery is idempotent.
    """
    update_lookup = LookupTable(
        _get_latest_feed_records(deliveries, "precipitation"), READING_KEY
    )
    updates = update_lookup.table.select("*", *year_and_month())
    affected_months = LookupTable(updates.select(*MONTH_KEY).distinct(), MONTH_KEY)
    archived = filter_valid_station_readings(archive, "precipitation").select(
        "*", *year_and_month()
    )
    unchanged = update_lookup.join(
        affected_months.join(archived, "left_semi"), "left_anti"
    )
    columns = [*MONTH_KEY, "precipitation"]
    return (
        unchanged.select(columns)
        .unionByName(updates.select(columns))
        .groupBy(*MONTH_KEY)
        .agg(F.sum(finite_or_null("precipitation")).alias("total"))
    )
