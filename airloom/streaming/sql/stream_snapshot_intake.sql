SELECT
    city, fetched_at_utc, file_id, count(*) OVER same_key AS n_files,
    TRY_CAST((doc -> '$.aqicn.aqi')::TEXT AS DOUBLE) AS aqi,
    TRY_CAST((doc -> '$.aqicn.pm25_iaqi')::TEXT AS DOUBLE) AS pm25_iaqi,
    TRY_CAST((doc -> '$.openmeteo.current_temp_c')::TEXT AS DOUBLE) AS current_temp_c
FROM _snapshot_documents
WHERE status = 'ok'
WINDOW same_key AS (PARTITION BY city, fetched_at_utc)
QUALIFY file_id = max(file_id) OVER same_key
