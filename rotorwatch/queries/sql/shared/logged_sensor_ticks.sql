-- The telemetry log on every 10-second tick: flagged, then filled, then masked.
WITH filled AS (
    SELECT turbine_id, bucket, ts AS reading_ts, line_id,
        (error_code IS DISTINCT FROM 0)::INTEGER AS has_error,
        (logger_time IS NULL)::INTEGER AS has_missing,
        bucket IS DISTINCT FROM lead(bucket) OVER earlier AS holds,
        last_value(logger_time IGNORE NULLS) OVER earlier AS logger_time,
        last_value(error_code IGNORE NULLS) OVER earlier AS error_code,
        last_value(wec_ava_windspeed IGNORE NULLS) OVER earlier AS wec_ava_windspeed,
        last_value(wec_max_windspeed IGNORE NULLS) OVER earlier AS wec_max_windspeed,
        last_value(wec_ava_rotation IGNORE NULLS) OVER earlier AS wec_ava_rotation,
        last_value(grid_power IGNORE NULLS) OVER earlier AS grid_power,
        last_value(grid_voltage IGNORE NULLS) OVER earlier AS grid_voltage,
        last_value(blade_angle IGNORE NULLS) OVER earlier AS blade_angle,
        last_value(bearing_temp IGNORE NULLS) OVER earlier AS bearing_temp,
        last_value(stator_temp IGNORE NULLS) OVER earlier AS stator_temp,
        last_value(converter_temp IGNORE NULLS) OVER earlier AS converter_temp,
        last_value(ambient_temp IGNORE NULLS) OVER earlier AS ambient_temp,
        last_value(control_mode IGNORE NULLS) OVER earlier AS control_mode
    FROM valid_readings
    WINDOW earlier AS (PARTITION BY turbine_id ORDER BY ts, line_id)
), buckets AS (
    SELECT turbine_id, max(bucket) AS final_bucket,
        unnest(generate_series(min(bucket), max(bucket), INTERVAL 10 MINUTE)) AS bucket
    FROM filled
    GROUP BY turbine_id
), grid AS (
    SELECT turbine_id, bucket, unnest(generate_series(
        bucket, least(bucket + INTERVAL 590 SECOND, final_bucket), INTERVAL 10 SECOND)) AS tick
    FROM buckets
), joined AS (
    SELECT g.*, coalesce(has_missing, 1) AS has_missing,
        f.* EXCLUDE (turbine_id, bucket, has_missing, holds)
    FROM grid g
    LEFT JOIN filled f
        ON f.turbine_id = g.turbine_id AND f.bucket = g.bucket AND (holds OR tick = g.bucket)
)
SELECT turbine_id, tick, bucket,
    CASE WHEN has_missing = 0
        THEN COLUMNS(* EXCLUDE (turbine_id, tick, bucket, has_missing)) END,
    has_missing
FROM joined
