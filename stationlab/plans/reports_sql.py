"""DuckDB SQL equivalents of the station reports."""

from stationlab.plans.shared_sql import (
    PRECIPITATION_DAYS,
    PRECIPITATION_MONTHS,
    TEMPERATURE_MONTHS,
    YEAR_AND_MONTH,
)

_VALID_READINGS = f"""(
    SELECT {YEAR_AND_MONTH}, station, temperature FROM temperature_readings
    WHERE obs_date IS NOT NULL AND isfinite(temperature))"""

YEARLY_EXTREMES = f"""
SELECT year, max(temperature) AS max_value, min(temperature) AS min_value
FROM {_VALID_READINGS} WHERE year BETWEEN 1950 AND 2014 GROUP BY year
"""

YEARLY_MAX_STATIONS = f"""
SELECT year, station, temperature AS max_value FROM {_VALID_READINGS} WHERE year BETWEEN 1950 AND 2014
QUALIFY temperature = max(temperature) OVER (PARTITION BY year)
"""

YEARLY_MIN_STATIONS = f"""
SELECT year, station, temperature AS min_value FROM {_VALID_READINGS} WHERE year BETWEEN 1950 AND 2014
QUALIFY temperature = min(temperature) OVER (PARTITION BY year)
"""

MONTHLY_READINGS_AT_LEAST = f"""
SELECT year, month, count(*) AS n_readings FROM {_VALID_READINGS}
WHERE temperature >= 10 AND year BETWEEN 1950 AND 2014 GROUP BY ALL
"""

MONTHLY_READINGS_ABOVE = f"""
SELECT year, month, count(*) AS n_readings FROM {_VALID_READINGS} WHERE temperature > 10 GROUP BY ALL
"""

MONTHLY_STATIONS_AT_LEAST = f"""
SELECT year, month, count(DISTINCT station) AS n_stations FROM {_VALID_READINGS}
WHERE temperature >= 10 AND station IS NOT NULL AND year BETWEEN 1950 AND 2014 GROUP BY ALL
"""

MONTHLY_STATIONS_ABOVE = f"""
SELECT year, month, count(DISTINCT station) AS n_stations FROM {_VALID_READINGS}
WHERE temperature > 10 AND station IS NOT NULL GROUP BY ALL
"""

MONTHLY_MEAN_BY_STATION = f"""
SELECT year, month, station, avg_value FROM {TEMPERATURE_MONTHS} WHERE year BETWEEN 1960 AND 2014
"""

MONTHLY_MEAN_RANKED = f"""
SELECT year, month, station, avg_value FROM {TEMPERATURE_MONTHS} WHERE year BETWEEN 1950 AND 2014
"""

STATION_SCREEN = f"""
SELECT station, max_temp, max_daily_precip
FROM (SELECT station, max(temperature) AS max_temp FROM temperature_readings
      WHERE isfinite(temperature) GROUP BY station)
JOIN (SELECT station, max(total) AS max_daily_precip FROM {PRECIPITATION_DAYS} GROUP BY station)
    USING (station)
WHERE max_temp BETWEEN 25 AND 30 AND max_daily_precip BETWEEN 100 AND 200
"""

REGIONAL_MONTHLY_PRECIP = f"""
SELECT year, month, avg(total) AS avg_precip FROM {PRECIPITATION_MONTHS}
WHERE year BETWEEN 1993 AND 2016
  AND station IN (SELECT station FROM region_stations WHERE region_name = 'ostmere')
GROUP BY ALL
"""

RUN_STATION_REPORTS = f"""
SELECT 'yearly_extremes' AS report, count(*) AS n_rows FROM ({YEARLY_EXTREMES})
UNION ALL SELECT 'yearly_max_stations', count(*) FROM ({YEARLY_MAX_STATIONS})
UNION ALL SELECT 'yearly_min_stations', count(*) FROM ({YEARLY_MIN_STATIONS})
UNION ALL SELECT 'monthly_readings_at_least', count(*) FROM ({MONTHLY_READINGS_AT_LEAST})
UNION ALL SELECT 'monthly_readings_above', count(*) FROM ({MONTHLY_READINGS_ABOVE})
UNION ALL SELECT 'monthly_stations_at_least', count(*) FROM ({MONTHLY_STATIONS_AT_LEAST})
UNION ALL SELECT 'monthly_stations_above', count(*) FROM ({MONTHLY_STATIONS_ABOVE})
UNION ALL SELECT 'monthly_mean_by_station', count(*) FROM ({MONTHLY_MEAN_BY_STATION})
UNION ALL SELECT 'monthly_mean_ranked', count(*) FROM ({MONTHLY_MEAN_RANKED})
UNION ALL SELECT 'station_screen', count(*) FROM ({STATION_SCREEN})
UNION ALL SELECT 'regional_monthly_precip', count(*) FROM ({REGIONAL_MONTHLY_PRECIP})
"""
