SELECT
    run_id,
    CASE WHEN w.source IS NULL THEN 'air_only' WHEN a.source IS NULL THEN 'weather_only'
        ELSE 'paired' END AS state,
    coalesce(w.city, a.city) AS city, a.fetched_at AS air_at, w.fetched_at AS weather_at,
    CASE WHEN (a.doc ->> '$.status') = 'ok'
        THEN TRY_CAST((a.doc -> '$.data.aqi')::TEXT AS DOUBLE) END AS aqi,
    TRY_CAST((w.doc -> '$.current_weather.temperature')::TEXT AS DOUBLE) AS current_temp_c
FROM (SELECT * FROM _answers WHERE source = 'air') a
FULL JOIN (SELECT * FROM _answers WHERE source = 'weather') w USING (run_id)
