"""DuckDB SQL equivalents of the station network jobs."""

from stationlab.plans.shared_sql import (
    LATEST_ENTRIES,
    VALID_COORDINATES,
    POSITIONS,
    TARGETS,
    TEMPERATURE_DAYS,
    TEMPERATURES,
    VALID_TIME,
    great_circle_km,
)

_RANKED_NEIGHBORS = f"""(
    SELECT a.station, b.station AS neighbor, {great_circle_km("a", "b")} AS distance_km,
           row_number() OVER (PARTITION BY a.station ORDER BY distance_km, b.station) AS place
    FROM {POSITIONS} a JOIN {POSITIONS} b ON a.station <> b.station)"""

LOAD_STATION_REGISTER = f"""
SELECT station, station_name,
       if(isfinite(measurement_height), measurement_height, NULL) AS measurement_height,
       if(located, latitude, NULL) AS latitude, if(located, longitude, NULL) AS longitude,
       readings_from, readings_to, if(isfinite(elevation), elevation, NULL) AS elevation,
       located, n_entries
FROM (SELECT *, coalesce({VALID_COORDINATES}, false) AS located FROM {LATEST_ENTRIES})
"""

READINGS_WITH_COORDINATES = f"""
SELECT station, obs_date, obs_time, temperature, latitude, longitude,
       CASE WHEN latitude IS NOT NULL THEN 'located'
            WHEN station IN (SELECT station FROM stations) THEN 'no_position'
            ELSE 'unknown_station' END AS status
FROM temperature_readings LEFT JOIN {POSITIONS} USING (station)
WHERE isfinite(temperature)
"""

NEAREST_STATIONS = f"""
SELECT station, place::INT AS neighbor_rank, neighbor, distance_km
FROM {_RANKED_NEIGHBORS} WHERE place <= 5
"""

STATIONS_NEAR_TARGETS = f"""
SELECT target_id, s.station, {great_circle_km("t", "s")} AS distance_km,
       (SELECT count(*) FROM {TEMPERATURES} r
        WHERE r.station = s.station AND r.obs_date < t.target_date) AS n_readings
FROM {TARGETS} t JOIN {POSITIONS} s ON {great_circle_km("t", "s")} <= 100
"""

NEIGHBOR_CONSISTENCY = f"""
WITH days AS {TEMPERATURE_DAYS}, links AS (
    SELECT station, neighbor, exp(-pow(distance_km / 100, 2)) AS weight
    FROM {_RANKED_NEIGHBORS} WHERE place <= 10 AND distance_km <= 300)
SELECT *, round(abs(midrange - expected), 6) > 5 AS suspect FROM (
    SELECT own.station, own.obs_date, own.midrange, count(*)::INT AS n_neighbors,
           sum(weight * other.midrange) / sum(weight) AS expected
    FROM days own
    JOIN links ON links.station = own.station
    JOIN days other ON other.station = neighbor AND other.obs_date = own.obs_date
    GROUP BY ALL)
"""

STATION_DATA_AUDIT = f"""
WITH readings AS (
    SELECT *, coalesce(obs_date IS NOT NULL AND {VALID_TIME} AND isfinite(value), false) AS usable
    FROM (
        SELECT 'temperature' AS feed, station, obs_date, obs_time, temperature AS value
        FROM temperature_readings
        UNION ALL
        SELECT 'precipitation', station, obs_date, obs_time, precipitation
        FROM precipitation_readings)
    WHERE station IS NOT NULL
), conflicts AS (
    SELECT feed, station, count(*) AS conflicts FROM (
        SELECT feed, station FROM readings WHERE usable
        GROUP BY feed, station, obs_date, obs_time HAVING count(DISTINCT value) > 1)
    GROUP BY ALL
), gaps AS (
    SELECT feed, station, max(gap) AS gap FROM (
        SELECT feed, station,
               lag(obs_date) OVER (PARTITION BY feed, station ORDER BY obs_date) AS previous,
               obs_date - previous - 1 AS gap
        FROM (SELECT DISTINCT feed, station, obs_date FROM readings WHERE usable))
    GROUP BY ALL)
SELECT feed, station, count(*) AS n_rows, count(*) FILTER (NOT usable) AS n_unusable,
       count(*) FILTER (usable) - count(DISTINCT (obs_date, obs_time)) FILTER (usable) AS n_repeats,
       coalesce(max(conflicts), 0) AS n_conflicts,
       count(DISTINCT obs_date) FILTER (usable) AS n_days,
       min(obs_date) FILTER (usable) AS first_date, max(obs_date) FILTER (usable) AS last_date,
       coalesce(max(gap), 0)::INT AS longest_gap,
       coalesce(station IN (SELECT station FROM stations), false) AS registered
FROM readings LEFT JOIN conflicts USING (feed, station) LEFT JOIN gaps USING (feed, station)
GROUP BY feed, station
"""
