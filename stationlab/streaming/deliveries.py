"""Streaming ingestion of delivered reading lines.

Deduplication and late-arrival detection are based on each line's ``received_at``. Watermarks
are not used, since they would make the result depend on the order in which lines are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, to_date

from stationlab.operators.corrections import (
    DELIVERY_ORDER,
    READING_KEY,
    get_latest_deliveries,
)
from stationlab.operators.readings import round_precipitation
from stationlab.sources.deliveries import parse_reading_lines
from stationlab.sources.revisions import VersionedTable
from stationlab.streaming.live_table import LiveTable, create_result_table

STATION_DAY_KEYS = ["station", "obs_date"]


def latest_readings(lines: DataFrame, folder: str) -> LiveTable:
    """Keep the latest line per feed, station and timestamp.

    Invalid lines are appended to ``folder/quarantine``.
    """
    keys = ["feed", "station", "observed_at"]
    table = VersionedTable(lines.sparkSession, f"{folder}/result", keys, DELIVERY_ORDER)
    quarantine = VersionedTable(lines.sparkSession, f"{folder}/quarantine")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted, rejected = parse_reading_lines(batch_df)
        readings = accepted.select(
            *keys, "reading_value", "quality", "line_id", "received_at"
        )
        quarantine.append(rejected, batch_id)
        table.upsert(get_latest_deliveries(readings, keys), batch_id)

    return LiveTable(lines, folder, table, apply_batch)


def daily_precipitation_by_deadline(
    lines: DataFrame, folder: str, deadline_days: int = 7
) -> LiveTable:
    """Maintain daily totals of deduplicated on-time readings. Late lines go to ``folder/late``."""
    spark = lines.sparkSession
    # Late lines are sparse and span decades, so partition them by year instead of by month.
    year = F.year("obs_date")
    month = 100 * F.year("obs_date") + F.month("obs_date")
    on_time_table = VersionedTable(
        spark, f"{folder}/timely", READING_KEY, DELIVERY_ORDER, partition=month
    )
    late_table = VersionedTable(
        spark, f"{folder}/late", [*STATION_DAY_KEYS, "line_id"], partition=year
    )
    totals_table = create_result_table(lines, folder, STATION_DAY_KEYS)
    is_late = datediff(to_date("received_at"), "obs_date") > deadline_days

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_time_table.upsert(get_latest_deliveries(batch_df.filter(~is_late)), batch_id)
        late_table.upsert(batch_df.filter(is_late), batch_id)
        changes = on_time_table.changes(batch_id).unionByName(
            late_table.changes(batch_id)
        )
        affected_keys = changes.select(STATION_DAY_KEYS).distinct()
        on_time_df = on_time_table.read(matching=affected_keys).select(
            *STATION_DAY_KEYS, "reading_value"
        )
        late_df = late_table.read(matching=affected_keys).select(
            *STATION_DAY_KEYS, "line_id"
        )
        daily_totals = (
            on_time_df.unionByName(late_df, allowMissingColumns=True)
            .groupBy(STATION_DAY_KEYS)
            .agg(
                count("reading_value").alias("n_readings"),
                round_precipitation(F.sum("reading_value")).alias("total_precip"),
                count("line_id").alias("n_late"),
            )
        )
        totals_table.upsert(daily_totals, batch_id)

    readings = parse_reading_lines(
        lines.filter(col("feed") == "precipitation")
    ).accepted
    return LiveTable(readings, folder, totals_table, apply_batch)
