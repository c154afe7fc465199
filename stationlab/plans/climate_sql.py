"""DuckDB reference queries for the climate summary jobs."""

from stationlab.plans.shared_sql import (
    LATEST_ENTRIES,
    PRECIPITATION,
    PRECIPITATION_DAYS,
    PRECIPITATION_MONTHS,
    REGION_MEMBERS,
    TEMPERATURE_DAYS,
    TEMPERATURE_MONTHS,
    TEMPERATURES,
    VALID_TIME,
)

SQL_STATION_YEAR_SUMMARY = f"""
SELECT station, year(obs_date)::INT AS year, station_name,
       count(temperature) AS n_temperature, avg(temperature) AS avg_temperature,
       count(precipitation) AS n_precipitation, round(sum(precipitation), 3) AS total_precip
FROM (FROM {TEMPERATURES} UNION ALL BY NAME FROM {PRECIPITATION})
LEFT JOIN {LATEST_ENTRIES} USING (station)
GROUP BY ALL
"""

DAILY_TEMPERATURE_SUMMARY = f"SELECT * FROM {TEMPERATURE_DAYS}"

PRECIP_PERIOD_TOTALS = f"""
SELECT station, 'day' AS period, obs_date AS period_start,
       count(*) AS n_readings, round(sum(precipitation), 3) AS total_precip
FROM {PRECIPITATION} GROUP BY ALL
UNION ALL
SELECT station, 'month', date_trunc('month', obs_date)::DATE, count(*), round(sum(precipitation), 3)
FROM {PRECIPITATION} GROUP BY ALL
"""

STATION_RECORDS = f"""
SELECT * FROM (
    SELECT station,
           max(temperature) AS max_temp,
           first(obs_date ORDER BY temperature DESC, obs_date) AS max_temp_date,
           min(temperature) AS min_temp,
           first(obs_date ORDER BY temperature, obs_date) AS min_temp_date
    FROM {TEMPERATURES} GROUP BY station)
FULL JOIN (
    SELECT station, max(total) AS max_daily_precip,
           first(obs_date ORDER BY total DESC, obs_date) AS wettest_date
    FROM {PRECIPITATION_DAYS} GROUP BY station) USING (station)
"""

PRECIP_BY_TEMPERATURE = f"""
SELECT (5 * floor(round(midrange, 3) / 5))::INT AS band_start, count(*) AS n_days,
       count(*) FILTER (total >= 1) AS n_wet_days,
       avg(total) AS avg_precip, max(total) AS max_precip
FROM {TEMPERATURE_DAYS} JOIN {PRECIPITATION_DAYS} USING (station, obs_date)
GROUP BY ALL
"""

REGIONAL_MONTHLY_CLIMATE = f"""
SELECT region_name, year, month,
       count(avg_value) AS n_temp_stations, avg(avg_value) AS avg_temp,
       count(total) AS n_precip_stations, avg(total) AS avg_precip
FROM {TEMPERATURE_MONTHS}
FULL JOIN {PRECIPITATION_MONTHS} USING (station, year, month)
JOIN {REGION_MEMBERS} USING (station)
GROUP BY ALL
"""

MONTHLY_ANOMALIES = f"""
WITH months AS {TEMPERATURE_MONTHS}, normals AS (
    SELECT station, month, count(*) AS n, avg(avg_value) AS normal_value
    FROM months WHERE year BETWEEN 1950 AND 2014 GROUP BY ALL)
SELECT station, year, month, avg_value, coalesce(n, 0)::INT AS n_years, normal_value,
       avg_value - normal_value AS anomaly
FROM months LEFT JOIN normals USING (station, month)
"""

STATION_WARMING_TREND = f"""
SELECT station, count(*) AS n_months, min(year) AS first_year, max(year) AS last_year,
       10 * sum(x * v) / nullif(sum(x * x), 0) AS trend_per_decade
FROM (
    SELECT station, year, year - avg(year) OVER same_month AS x,
           avg_value - avg(avg_value) OVER same_month AS v
    FROM {TEMPERATURE_MONTHS} WINDOW same_month AS (PARTITION BY station, month))
GROUP BY station
"""

WARM_SPELLS = f"""
SELECT station, min(obs_date) AS start_date, max(obs_date) AS end_date,
       count(*)::INT AS n_days, max(max_value) AS max_value
FROM (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY station ORDER BY obs_date) AS spell
    FROM (
        SELECT *, lag(obs_date) OVER (PARTITION BY station ORDER BY obs_date)
                  IS DISTINCT FROM obs_date - 1 AS begins
        FROM {TEMPERATURE_DAYS} WHERE max_value >= 10))
GROUP BY station, spell HAVING count(*) >= 5
"""

WETTEST_FIVE_DAYS = f"""
SELECT * FROM (
    SELECT ending.station, year(ending.obs_date)::INT AS year, ending.obs_date AS end_date,
           round(sum(precipitation), 3) AS total_precip, count(DISTINCT r.obs_date)::INT AS n_days
    FROM {PRECIPITATION_DAYS} ending
    JOIN {PRECIPITATION} r
      ON r.station = ending.station AND r.obs_date BETWEEN ending.obs_date - 4 AND ending.obs_date
    GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY station, year ORDER BY total_precip DESC, end_date) = 1
"""

SEASON_HOUR_PROFILE = f"""
SELECT month, hour, count(*) AS n_stations, sum(n)::BIGINT AS n_readings, avg(mean) AS avg_value
FROM (
    SELECT station, month(obs_date)::INT AS month, try_cast(obs_time[1:2] AS INT) AS hour,
           count(*) AS n, avg(temperature) AS mean
    FROM {TEMPERATURES} WHERE {VALID_TIME} GROUP BY ALL)
GROUP BY ALL
"""
