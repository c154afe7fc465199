"""DuckDB SQL fragments shared by the reference queries for job results.

The queries only run in tests, so they use brute force wherever that is simplest.
"""

VALID_TIME = "regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
# Check for NaN explicitly: DuckDB may evaluate a range predicate from file statistics that omit it.
VALID_COORDINATES = (
    "isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180"
)
YEAR_AND_MONTH = "year(obs_date)::INT AS year, month(obs_date)::INT AS month"

TEMPERATURES = """(
    SELECT * FROM temperature_readings
    WHERE station IS NOT NULL AND obs_date IS NOT NULL AND isfinite(temperature))"""

PRECIPITATION = """(
    SELECT * FROM precipitation_readings
    WHERE station IS NOT NULL AND obs_date IS NOT NULL AND isfinite(precipitation))"""

TEMPERATURE_DAYS = f"""(
    SELECT station, obs_date, count(*) AS n_readings, min(temperature) AS min_value,
           max(temperature) AS max_value, (min(temperature) + max(temperature)) / 2 AS midrange
    FROM {TEMPERATURES} GROUP BY ALL)"""

TEMPERATURE_MONTHS = f"""(
    SELECT {YEAR_AND_MONTH}, station, count(*)::INT AS n_days, avg(midrange) AS avg_value
    FROM {TEMPERATURE_DAYS} GROUP BY ALL)"""

PRECIPITATION_DAYS = f"""(
    SELECT station, obs_date, round(sum(precipitation), 3) AS total
    FROM {PRECIPITATION} GROUP BY ALL)"""

PRECIPITATION_MONTHS = f"""(
    SELECT station, {YEAR_AND_MONTH}, sum(precipitation) AS total
    FROM {PRECIPITATION} GROUP BY ALL)"""

LATEST_ENTRIES = """(
    SELECT *, count(*) OVER (PARTITION BY station) AS n_entries
    FROM stations WHERE station IS NOT NULL
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY station))"""

POSITIONS = f"(SELECT station, latitude, longitude FROM {LATEST_ENTRIES} WHERE {VALID_COORDINATES})"

TARGETS = f"(SELECT * FROM forecast_targets WHERE target_date IS NOT NULL AND {VALID_COORDINATES})"

REGION_MEMBERS = """(
    SELECT DISTINCT station, region_name FROM region_stations WHERE region_name IS NOT NULL)"""

VALIDATED_LINES = r"""(
    SELECT *, CASE
        WHEN len(f) <> 5 THEN 'shape'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'station'
        WHEN NOT regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             OR f[2] LIKE '0000%' OR try_cast(f[2] AS DATE) IS NULL THEN 'date'
        WHEN NOT regexp_full_match(f[3], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'time'
        WHEN NOT regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?') THEN 'value' END AS fault
    FROM (SELECT *, string_split(raw_line, ';') AS f FROM reading_lines))"""

ACCEPTED_LINES = f"""(
    SELECT line_id, feed, received_at, try_cast(f[1] AS BIGINT) AS station,
           try_cast(f[2] AS DATE) AS obs_date, f[3] AS obs_time,
           try_cast(f[2] || ' ' || f[3] AS TIMESTAMP) AS observed_at,
           try_cast(f[4] AS DOUBLE) AS reading_value, nullif(f[5], '') AS quality
    FROM {VALIDATED_LINES} WHERE fault IS NULL AND feed IN ('temperature', 'precipitation'))"""

LATEST_LINES = f"""(
    SELECT * FROM {ACCEPTED_LINES}
    QUALIFY row_number() OVER (
        PARTITION BY feed, station, observed_at ORDER BY received_at DESC, line_id DESC) = 1)"""


def great_circle_km(a: str, b: str) -> str:
    """Return SQL for the great-circle distance in km between rows of two table aliases."""
    return f"""2 * 6367 * asin(sqrt(least(1,
        pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
          * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))"""


def valid_vectors_sql(table: str, width: int, vector_col: str = "features") -> str:
    """Return a subquery selecting rows whose vector has ``width`` elements, all finite."""
    return f"""(
        SELECT * FROM {table} WHERE len({vector_col}) = {width}
        AND len(list_filter({vector_col}, lambda x: isfinite(x))) = {width})"""


def squared_distance(a: str, b: str, width: int) -> str:
    """Return SQL for the squared Euclidean distance between two lists."""
    return " + ".join(f"pow({a}[{i}] - {b}[{i}], 2)" for i in range(1, width + 1))
