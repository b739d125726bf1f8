SELECT
    file_id, status, city, fetched_at_utc,
    TRY_CAST((doc -> '$.latitude')::TEXT AS DOUBLE) AS latitude,
    CASE WHEN json_type(doc, '$.aqicn.station') = 'VARCHAR'
        THEN doc ->> '$.aqicn.station' END AS station,
    TRY_CAST((doc -> '$.aqicn.aqi')::TEXT AS DOUBLE) AS aqi,
    TRY_CAST((doc -> '$.openmeteo.current_temp_c')::TEXT AS DOUBLE) AS current_temp_c,
    CASE WHEN json_type(doc, '$.aqicn.forecast_pm25') = 'ARRAY'
        THEN json_array_length(doc, '$.aqicn.forecast_pm25')::INT END AS forecast_days,
    CASE WHEN json_type(doc, '$.openmeteo.hourly_temps') = 'ARRAY'
        THEN json_array_length(doc, '$.openmeteo.hourly_temps')::INT END AS hourly_entries
FROM _snapshot_documents
WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_id, status FROM _snapshot_documents WHERE status <> 'ok'
