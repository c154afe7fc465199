"""DuckDB SQL equivalents of the ingest, correction and export jobs."""

from stationlab.plans.shared_sql import (
    VALIDATED_LINES,
    ACCEPTED_LINES,
    PRECIPITATION,
    PRECIPITATION_MONTHS,
    REGION_MEMBERS,
    VALID_TIME,
    LATEST_LINES,
    YEAR_AND_MONTH,
)

INGEST_READING_FILES = f"""
SELECT line_id, feed, station, observed_at, reading_value, quality FROM {ACCEPTED_LINES}
"""

VALIDATE_READING_FILES = f"""
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (fault = 'shape') AS n_bad_shape,
       count(*) FILTER (fault = 'station') AS n_bad_station,
       count(*) FILTER (fault = 'date') AS n_bad_date,
       count(*) FILTER (fault = 'time') AS n_bad_time,
       count(*) FILTER (fault = 'value') AS n_bad_value,
       min(line_id) FILTER (fault IS NOT NULL) AS first_bad_line, count(fault) = 0 AS accepted
FROM {VALIDATED_LINES} GROUP BY file_name
"""

INGEST_POINT_FILES = r"""
WITH fields AS (
    SELECT *, list_transform(string_split(raw_line, ';'), lambda x: trim(x, ' ')) AS f
    FROM point_lines WHERE layout IN ('unlabeled', 'label_first', 'label_last')
), parts AS (
    SELECT line_id, file_name,
           CASE layout WHEN 'label_first' THEN f[1] WHEN 'label_last' THEN f[-1] END AS label,
           CASE layout WHEN 'label_first' THEN f[2:] WHEN 'label_last' THEN f[:len(f) - 1]
                ELSE f END AS texts
    FROM fields
), parsed AS (
    SELECT *, len(texts) AS width FROM parts
    WHERE coalesce(label, '0') IN ('-1', '0', '1') AND len(texts) > 0
      AND len(texts) = len(list_filter(texts, lambda x: isfinite(try_cast(x AS DOUBLE))
              AND regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')))
), widths AS (
    SELECT file_name, width FROM parsed GROUP BY file_name, width
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, width) = 1)
SELECT line_id, file_name, label::INT AS class_label, texts::DOUBLE[] AS features
FROM parsed JOIN widths USING (file_name, width)
"""

INGEST_CATEGORY_FILES = r"""
SELECT line_id, file_name, f[1] AS feature_a, f[2] AS feature_b, f[3]::INT AS class_label
FROM (
    SELECT *, list_filter(regexp_split_to_array(raw_line, '[ \t\n\v\f\r]'), lambda x: x <> '') AS f
    FROM point_lines WHERE layout = 'categories')
WHERE len(f) = 3 AND f[3] IN ('0', '1')
"""

UPSERT_TEMPERATURE_DELIVERIES = f"""
WITH winners AS (
    SELECT station, obs_date, obs_time, reading_value AS temperature, quality
    FROM {LATEST_LINES} WHERE feed = 'temperature')
SELECT * REPLACE (if(isfinite(temperature), temperature, NULL) AS temperature) FROM (
    SELECT *, 'kept' AS origin
    FROM temperature_readings ANTI JOIN winners USING (station, obs_date, obs_time)
    UNION ALL SELECT *, 'updated'
    FROM winners SEMI JOIN temperature_readings USING (station, obs_date, obs_time)
    UNION ALL SELECT *, 'inserted'
    FROM winners ANTI JOIN temperature_readings USING (station, obs_date, obs_time))
"""

REFRESH_MONTHLY_PRECIP = f"""
WITH winners AS (
    SELECT station, obs_date, obs_time, reading_value AS precipitation, quality
    FROM {LATEST_LINES} WHERE feed = 'precipitation'
), merged AS (
    SELECT station, {YEAR_AND_MONTH}, sum(precipitation) AS merged_total
    FROM (FROM precipitation_readings ANTI JOIN winners USING (station, obs_date, obs_time)
          UNION ALL FROM winners)
    WHERE isfinite(precipitation) GROUP BY ALL)
SELECT station, year, month, round(total, 3) AS old_total, round(merged_total, 3) AS new_total
FROM (SELECT DISTINCT station, {YEAR_AND_MONTH} FROM winners)
LEFT JOIN {PRECIPITATION_MONTHS} USING (station, year, month)
LEFT JOIN merged USING (station, year, month)
"""

EXPORT_REGION_READINGS = rf"""
SELECT region_name, station, obs_date, obs_time, precipitation,
       if(regexp_full_match(quality, '[^;\r\n]+'), quality, NULL) AS quality
FROM {PRECIPITATION} JOIN {REGION_MEMBERS} USING (station)
WHERE {VALID_TIME} AND region_name <> ''
"""
