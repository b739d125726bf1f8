-- The usable weather answers, flattened at the hour of the city's own clock.
WITH usable AS (
    SELECT a.*, doc -> 'current_weather' AS now, doc -> 'hourly' AS hourly, least(
        hour(fetched_at AT TIME ZONE coalesce(tz, 'UTC')),
        json_array_length(doc, '$.hourly.temperature_2m')::BIGINT - 1
    ) AS i
    FROM _answers a LEFT JOIN cities USING (city)
    WHERE source = 'weather' AND reason IS NULL
)
SELECT
    run_id, city, fetched_at,
    TRY_CAST((now -> 'temperature')::TEXT AS DOUBLE) AS current_temp_c,
    TRY_CAST((now -> 'windspeed')::TEXT AS DOUBLE) AS current_wind_kmh,
    TRY_CAST((now -> 'winddirection')::TEXT AS DOUBLE) AS current_wind_dir,
    CASE WHEN TRY_CAST((now -> 'weathercode')::TEXT AS DOUBLE) % 1 = 0
        THEN TRY_CAST(now ->> 'weathercode' AS BIGINT) END AS weathercode,
    i::INT AS hour_index,
    TRY_CAST((hourly -> 'temperature_2m' -> i)::TEXT AS DOUBLE) AS hourly_temp_c,
    TRY_CAST((hourly -> 'relativehumidity_2m' -> i)::TEXT AS DOUBLE) AS hourly_humidity,
    TRY_CAST((hourly -> 'apparent_temperature' -> i)::TEXT AS DOUBLE) AS apparent_temp_c,
    TRY_CAST((hourly -> 'precipitation' -> i)::TEXT AS DOUBLE) AS precipitation_mm,
    TRY_CAST((hourly -> 'rain' -> i)::TEXT AS DOUBLE) AS rain_mm,
    TRY_CAST((hourly -> 'windspeed_10m' -> i)::TEXT AS DOUBLE) AS windspeed_kmh,
    TRY_CAST((hourly -> 'winddirection_10m' -> i)::TEXT AS DOUBLE) AS winddir_deg,
    TRY_CAST((hourly -> 'windgusts_10m' -> i)::TEXT AS DOUBLE) AS windgusts_kmh,
    TRY_CAST((hourly -> 'uv_index' -> i)::TEXT AS DOUBLE) AS uv_index,
    TRY_CAST((hourly -> 'visibility' -> i)::TEXT AS DOUBLE) AS visibility_m,
    TRY_CAST((hourly -> 'surface_pressure' -> i)::TEXT AS DOUBLE) AS pressure_hpa,
    TRY_CAST((hourly -> 'cloudcover' -> i)::TEXT AS DOUBLE) AS cloudcover_pct,
    TRY_CAST((hourly -> 'dewpoint_2m' -> i)::TEXT AS DOUBLE) AS dewpoint_c,
    [TRY_CAST(e::TEXT AS DOUBLE) FOR e IN TRY_CAST(hourly -> 'temperature_2m' AS JSON[])][:24]
        AS hourly_temps,
    [TRY_CAST(e::TEXT AS DOUBLE) FOR e IN TRY_CAST(hourly -> 'windspeed_10m' AS JSON[])][:24]
        AS hourly_winds,
    [TRY_CAST(e::TEXT AS DOUBLE) FOR e IN TRY_CAST(hourly -> 'relativehumidity_2m' AS JSON[])][:24]
        AS hourly_humidity_arr
FROM usable
