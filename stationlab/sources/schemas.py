"""Explicit schemas for all input tables. Schema inference is never used."""

SCHEMAS = {
    "temperature_readings": (
        "station bigint, obs_date date, obs_time string, temperature double, quality string"
    ),
    "precipitation_readings": (
        "station bigint, obs_date date, obs_time string, precipitation double, quality string"
    ),
    "stations": (
        "entry_id bigint, station bigint, station_name string, measurement_height double,"
        " latitude double, longitude double, readings_from string, readings_to string,"
        " elevation double"
    ),
    "region_stations": "station bigint, region_name string",
    "region_list": "station bigint",
    "reading_lines": (
        "line_id bigint, file_name string, feed string, received_at timestamp_ntz, raw_line string"
    ),
    "forecast_targets": "target_id bigint, latitude double, longitude double, target_date date",
    "cluster_points": "point_id bigint, features array<double>",
    "labeled_points": "point_id bigint, class_label int, features array<double>",
    "signed_points": "point_id bigint, class_label int, features array<double>",
    "query_points": "query_id bigint, features array<double>",
    "category_examples": "example_id bigint, feature_a string, feature_b string, class_label int",
    "point_lines": "line_id bigint, file_name string, layout string, raw_line string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
