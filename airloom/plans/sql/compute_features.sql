WITH fresh AS (
    SELECT DISTINCT ON (city, fetched_at_utc)
        city, fetched_at_utc AS ts, file_id,
        TRY_CAST((doc -> '$.aqicn.aqi')::TEXT AS DOUBLE) AS aqi,
        coalesce(
            nullif(TRY_CAST((doc -> '$.openmeteo.current_temp_c')::TEXT AS DOUBLE), 0),
            TRY_CAST(coalesce((doc -> '$.openmeteo.hourly_temp_c')::TEXT, '0') AS DOUBLE)
        ) AS temp_c
    FROM _snapshot_documents
    WHERE status = 'ok'
    ORDER BY file_id DESC
), timeline AS (
    SELECT *, list(aqi) FILTER (aqi IS NOT NULL) OVER (
        PARTITION BY city ORDER BY ts, reading_id NULLS LAST
        ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING
    ) AS h
    FROM (SELECT city, ts, reading_id, aqi FROM _readings UNION ALL BY NAME SELECT * FROM fresh)
)
SELECT
    city, ts AS "timestamp", file_id, hour(ts)::INT AS "hour", aqi, temp_c,
    h[-1] AS aqi_lag_1h, h[-24] AS aqi_lag_24h,
    floor(list_max(if(len(h) >= 24, h[-24:], NULL)) * 1e2 + 0.500001) / 1e2 AS aqi_rolling_24h_max,
    floor((h[-1] - h[-2]) * 1e4 + 0.500001) / 1e4 AS aqi_change_rate_1h
FROM timeline
WHERE file_id IS NOT NULL
