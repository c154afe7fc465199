"""Neighbor searches between geographic locations.

Locations are represented as unit vectors, whose Euclidean distance increases with great-circle
distance, so the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit

from stationlab.functions.geo import great_circle_km, unit_chord_length, unit_vector
from stationlab.lookup import LookupTable
from stationlab.neighbors.search import nearest
from stationlab.neighbors.tiles import SLACK
from stationlab.operators.readings import filter_valid_station_readings
from stationlab.session import checkpoint

GRID_CELL_COLUMNS = ["cube_x", "cube_y", "cube_z"]


def find_nearest_stations(positions: DataFrame, k: int) -> DataFrame:
    """Find each station's ``k`` nearest other stations, breaking ties by lowest station number."""
    features = array(*unit_vector("latitude", "longitude"))
    station_vectors = checkpoint(
        positions.select("station", "latitude", "longitude", features)
    )
    pairs = nearest(
        station_vectors.toDF(
            "point_id", "other_latitude", "other_longitude", "features"
        ),
        station_vectors.toDF("query_id", "latitude", "longitude", "features"),
        width=3,
        k=k,
        distance=great_circle_km(
            "latitude", "longitude", "other_latitude", "other_longitude"
        ),
        exclude_self=True,
    )
    return pairs.select(
        col("query_id").alias("station"),
        "neighbor_rank",
        col("point_id").alias("neighbor"),
        col("distance").alias("distance_km"),
    )


def find_stations_within_radius(
    positions: DataFrame, queries: DataFrame, radius_km: float
) -> DataFrame:
    """Return each query's non-coordinate columns with every nearby ``station`` and ``distance_km``.

    Uses a 3D grid with cells as wide as the radius, so each query only searches 27 cells.
    """
    cell_size = unit_chord_length(max(radius_km, 1.0)) * SLACK
    axes = unit_vector("latitude", "longitude")
    cell_indices = {
        name: floor(axis / cell_size)
        for name, axis in zip(GRID_CELL_COLUMNS, axes, strict=True)
    }
    query_cells = queries
    for name, index in cell_indices.items():
        query_cells = query_cells.withColumn(
            name, explode(array(index - 1, index, index + 1))
        )
    query_cells = query_cells.withColumnsRenamed(
        {"latitude": "from_latitude", "longitude": "from_longitude"}
    )
    distance = great_circle_km(
        "from_latitude", "from_longitude", "latitude", "longitude"
    )
    passthrough_columns = queries.drop("latitude", "longitude").columns
    return (
        LookupTable(query_cells, GRID_CELL_COLUMNS)
        .join(positions.withColumns(cell_indices))
        .select(*passthrough_columns, "station", distance.alias("distance_km"))
        .filter(col("distance_km") <= radius_km)
    )


def get_history_near_targets(
    readings: DataFrame, positions: DataFrame, targets: DataFrame, radius_km: float
) -> DataFrame:
    """Count readings before each valid target's date for every station within ``radius_km``."""
    nearby = LookupTable(
        find_stations_within_radius(positions, targets, radius_km), ["station"]
    )
    station_ids = LookupTable(nearby.table.select("station").distinct(), ["station"])
    nearby_readings = station_ids.join(
        filter_valid_station_readings(readings, "temperature"), "left_semi"
    )
    by_station_day = nearby_readings.groupBy("station", "obs_date")
    prior_counts = nearby.join(by_station_day.count()).filter("obs_date < target_date")
    return (
        prior_counts.unionByName(
            nearby.table.withColumn("count", lit(0)), allowMissingColumns=True
        )
        .groupBy("target_id", "station", "distance_km")
        .agg(F.sum("count").alias("n_readings"))
    )
