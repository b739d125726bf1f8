WITH entries AS (
    SELECT
        run_id, city, fetched_at,
        TRY_CAST((doc -> '$.utc_offset_seconds')::TEXT AS DOUBLE) AS utc_offset,
        unnest(doc ->> '$.hourly.time[*]') AS local_time,
        generate_subscripts(doc ->> '$.hourly.time[*]', 1) AS pos,
        TRY_CAST(unnest(doc -> '$.hourly.temperature_2m[*]')::TEXT AS DOUBLE) AS temp_c,
        TRY_CAST(unnest(doc -> '$.hourly.relativehumidity_2m[*]')::TEXT AS DOUBLE) AS humidity_pct,
        TRY_CAST(unnest(doc -> '$.hourly.windspeed_10m[*]')::TEXT AS DOUBLE) AS windspeed_kmh,
        TRY_CAST(unnest(doc -> '$.hourly.precipitation[*]')::TEXT AS DOUBLE) AS precipitation_mm
    FROM _answers
    WHERE source = 'weather'
), forecasts AS (
    SELECT *, TRY_CAST(local_time || ':00Z' AS TIMESTAMPTZ) - to_seconds(utc_offset) AS valid_at
    FROM entries
    WHERE regexp_full_match(local_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d')
)
SELECT city, valid_at, run_id, count(*) OVER same_hour AS n_forecasts,
    temp_c, humidity_pct, windspeed_kmh, precipitation_mm
FROM forecasts
WHERE valid_at IS NOT NULL
WINDOW same_hour AS (PARTITION BY city, valid_at)
QUALIFY row_number() OVER (same_hour ORDER BY fetched_at DESC, run_id DESC, pos DESC) = 1
