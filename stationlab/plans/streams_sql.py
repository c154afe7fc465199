"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from stationlab.plans.classifiers_sql import NAIVE_BAYES_SCORES
from stationlab.plans.forecasts_sql import KERNEL_DAY_PROFILE
from stationlab.plans.reports_sql import STATION_SCREEN
from stationlab.plans.shared_sql import (
    ACCEPTED_LINES,
    PRECIPITATION_MONTHS,
    REGION_MEMBERS,
    TEMPERATURE_MONTHS,
    TEMPERATURES,
    LATEST_LINES,
    YEAR_AND_MONTH,
)

STREAM_YEARLY_EXTREMES = f"""
SELECT year(obs_date)::INT AS year, count(*) AS n_readings,
       max(temperature) AS max_value,
       first(station ORDER BY temperature DESC, station) AS max_station,
       min(temperature) AS min_value, first(station ORDER BY temperature, station) AS min_station
FROM {TEMPERATURES} GROUP BY ALL
"""

STREAM_MONTHLY_WARM_COUNTS = f"""
SELECT {YEAR_AND_MONTH}, count(*) AS n_readings, count(DISTINCT station) AS n_stations
FROM temperature_readings WHERE obs_date IS NOT NULL AND isfinite(temperature) AND temperature >= 10
GROUP BY ALL
"""

STREAM_MONTHLY_MEAN = f"SELECT * FROM {TEMPERATURE_MONTHS}"

STREAM_STATION_SCREEN = STATION_SCREEN

STREAM_REGIONAL_PRECIP = f"""
SELECT region_name, year, month, count(*) AS n_stations, avg(total) AS avg_precip
FROM {PRECIPITATION_MONTHS} JOIN {REGION_MEMBERS} USING (station) GROUP BY ALL
"""

STREAM_UPSERT_READINGS = f"""
SELECT feed, station, observed_at, reading_value, quality, line_id FROM {LATEST_LINES}
"""

STREAM_DAILY_PRECIP_DEADLINE = f"""
SELECT station, obs_date, count(*) FILTER (counted) AS n_readings,
       round(sum(reading_value) FILTER (counted), 3) AS total_precip,
       count(*) FILTER (late) AS n_late
FROM (
    SELECT *, received_at::DATE - obs_date > 7 AS late,
           NOT late AND row_number() OVER (
               PARTITION BY station, observed_at, late ORDER BY received_at DESC, line_id DESC
           ) = 1 AS counted
    FROM {ACCEPTED_LINES} WHERE feed = 'precipitation')
GROUP BY ALL
"""

STREAM_KERNEL_FORECAST = KERNEL_DAY_PROFILE

STREAM_NAIVE_BAYES_CLASSIFY = f"""
SELECT example_id, score_1 / nullif(score_0 + score_1, 0) AS probability, prediction
FROM {NAIVE_BAYES_SCORES} WHERE class_label IS NULL
"""
