"""DuckDB SQL equivalents of the kernel forecasts, weighting every reading for every hour."""

from stationlab.plans.shared_sql import (
    POSITIONS,
    TARGETS,
    TEMPERATURES,
    VALID_TIME,
    great_circle_km,
)

_READINGS_WITH_POSITIONS = f"""(
    SELECT *, obs_date + try_cast(obs_time AS TIME) AS observed_at
    FROM {TEMPERATURES} JOIN {POSITIONS} USING (station) WHERE {VALID_TIME})"""

_DEFAULT_TARGET = """(
    SELECT 0 AS target_id, 58.4274::DOUBLE AS latitude, 14.826::DOUBLE AS longitude,
           DATE '2013-07-04' AS target_date)"""

_GRID = """(
    SELECT n AS target_id, (n // 27)::INT AS grid_row, (n % 27)::INT AS grid_col,
           55 + grid_row / 2 AS latitude, 11 + grid_col / 2 AS longitude,
           DATE '2013-07-04' AS target_date
    FROM range(783) nodes(n))"""


def _target_hours_sql(targets: str, hours: str = "range(4, 25, 2)") -> str:
    return f"""(
        SELECT *, target_date + to_hours(hour) AS instant
        FROM (SELECT *, unnest({hours})::INT AS hour FROM {targets}))"""


def _history_sql(target_hours: str) -> str:
    return f"""(
        SELECT *, least(into_year, 365 - into_year)::INT AS day_gap,
               least(hours_apart, 24 - hours_apart) AS hour_gap
        FROM (
            SELECT target_id, hour, station, obs_date, obs_time, temperature, distance_km,
                   round_even((target_date - obs_date) % 365.25::DOUBLE, 0) AS into_year,
                   abs(hour * 3600 - epoch(observed_at::TIME)) / 3600 AS hours_apart
            FROM (SELECT t.*, station, {great_circle_km("t", "s")} AS distance_km
                  FROM {target_hours} t, {POSITIONS} s)
            JOIN {_READINGS_WITH_POSITIONS} USING (station)
            WHERE observed_at < instant))"""


def _kernel_weights_sql(target_hours: str) -> str:
    return f"""(
        SELECT *, exp(-pow(distance_km / 100, 2)) AS k_dist, exp(-pow(day_gap / 25, 2)) AS k_date,
               exp(-pow(hour_gap / 3, 2)) AS k_time
        FROM {_history_sql(target_hours)})"""


def _weighted_mean_sql(weight: str) -> str:
    return f"if(sum({weight}) >= 1e-300, sum(({weight}) * temperature) / sum({weight}), NULL)"


def _forecasts_sql(target_hours: str) -> str:
    return f"""(
        SELECT * REPLACE (coalesce(n_readings, 0) AS n_readings) FROM {target_hours} LEFT JOIN (
            SELECT target_id, hour, count(*) AS n_readings,
                   {_weighted_mean_sql("k_dist + k_date + k_time")} AS pred_sum,
                   {_weighted_mean_sql("k_dist * k_date * k_time")} AS pred_product
            FROM {_kernel_weights_sql(target_hours)} GROUP BY target_id, hour) USING (target_id, hour))"""


_OBSERVED = f"""(
    SELECT * EXCLUDE (km) FROM (
        SELECT target_id, hour, station, {great_circle_km("t", "r")} AS km,
               avg(temperature) AS observed
        FROM {_target_hours_sql(TARGETS)} t JOIN {_READINGS_WITH_POSITIONS} r ON observed_at = instant GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY target_id, hour ORDER BY km, station) = 1)"""

KERNEL_DAY_PROFILE = f"""
SELECT hour, n_readings, pred_sum, pred_product FROM {_forecasts_sql(_target_hours_sql(_DEFAULT_TARGET))}
"""

KERNEL_WEIGHTS = f"""
SELECT station, obs_date, obs_time, temperature, distance_km, day_gap, hour_gap,
       if(k_dist < 1e-300, 0, k_dist) AS k_dist, k_date, k_time
FROM {_kernel_weights_sql(_target_hours_sql(_DEFAULT_TARGET, "[12]"))}
"""

KERNEL_FORECAST_TARGETS = f"""
SELECT target_id, hour, n_readings, pred_sum, pred_product FROM {_forecasts_sql(_target_hours_sql(TARGETS))}
"""

KERNEL_FORECAST_GRID = f"""
SELECT grid_row, grid_col, latitude, longitude, pred_sum, pred_product
FROM {_forecasts_sql(_target_hours_sql(_GRID, "[12]"))}
"""

KERNEL_BACKTEST = f"""
SELECT target_id, hour, station, observed, pred_sum, pred_product,
       pred_sum - observed AS error_sum, pred_product - observed AS error_product
FROM {_OBSERVED} JOIN ({KERNEL_FORECAST_TARGETS}) USING (target_id, hour)
"""

_SEARCH_WEIGHT = """exp(-pow(distance_km / h_distance, 2)) * exp(-pow(day_gap / h_date, 2))
    * exp(-pow(hour_gap / h_time, 2))"""

KERNEL_BANDWIDTH_SEARCH = f"""
WITH bandwidths AS (
    FROM unnest([50, 100, 200]) a(h_distance), unnest([10, 25, 50]) b(h_date),
         unnest([1, 3, 6]) c(h_time)
), errors AS (
    SELECT h_distance, h_date, h_time, {_weighted_mean_sql(_SEARCH_WEIGHT)} - observed AS error
    FROM {_history_sql(_target_hours_sql(TARGETS))} JOIN {_OBSERVED} USING (target_id, hour), bandwidths
    GROUP BY h_distance, h_date, h_time, target_id, hour, observed)
SELECT *, row_number() OVER (ORDER BY n_cases DESC, rmse, h_distance, h_date, h_time) = 1 AS best
FROM (
    SELECT h_distance, h_date, h_time, count(error) AS n_cases, avg(abs(error)) AS mae,
           sqrt(avg(error * error)) AS rmse
    FROM bandwidths LEFT JOIN errors USING (h_distance, h_date, h_time) GROUP BY ALL)
"""

KERNEL_FILL_MISSING = f"""
WITH timed AS (
    SELECT station, obs_date + try_cast(obs_time AS TIME) AS observed_at,
           if(isfinite(temperature), temperature, NULL) AS temperature
    FROM temperature_readings WHERE station IS NOT NULL AND obs_date IS NOT NULL AND {VALID_TIME}
), gaps AS (
    SELECT station, observed_at FROM timed GROUP BY ALL HAVING count(temperature) = 0
), support AS (
    SELECT g.station, g.observed_at, temperature,
           abs(epoch(r.observed_at) - epoch(g.observed_at)) / 3600 AS hours
    FROM gaps g JOIN timed r USING (station) WHERE temperature IS NOT NULL AND hours <= 12)
SELECT station, observed_at, count(temperature) AS n_support,
       {_weighted_mean_sql("exp(-pow(hours / 3, 2))")} AS estimate
FROM gaps LEFT JOIN support USING (station, observed_at) GROUP BY station, observed_at
"""
