WITH air AS (
    SELECT DISTINCT ON (city, hour_start) *, date_trunc('hour', fetched_at) AS hour_start
    FROM _air_records
    ORDER BY fetched_at DESC, run_id DESC
), weather AS (
    SELECT DISTINCT ON (city, hour_start) *, date_trunc('hour', fetched_at) AS hour_start
    FROM _weather_records
    ORDER BY fetched_at DESC, run_id DESC
)
SELECT city, hour_start, air.run_id AS air_run_id, weather.run_id AS weather_run_id,
    aqi, current_temp_c
FROM air JOIN weather USING (city, hour_start)
