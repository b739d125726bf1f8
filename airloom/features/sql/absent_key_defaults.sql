-- The arrow gives SQL null only for an absent key, so coalesce leaves a JSON null alone.
SELECT
    file_id,
    coalesce(
        nullif(TRY_CAST((w -> 'current_temp_c')::TEXT AS DOUBLE), 0),
        TRY_CAST(coalesce((w -> 'hourly_temp_c')::TEXT, '0') AS DOUBLE)
    ) AS temp_c,
    TRY_CAST(coalesce((w -> 'hourly_humidity')::TEXT, '0') AS DOUBLE) AS humidity_pct,
    coalesce(
        nullif(TRY_CAST((w -> 'current_wind_kmh')::TEXT AS DOUBLE), 0),
        TRY_CAST(coalesce((w -> 'windspeed_kmh')::TEXT, '0') AS DOUBLE)
    ) AS windspeed_kmh,
    TRY_CAST(coalesce((w -> 'pressure_hpa')::TEXT, '1013') AS DOUBLE) AS pressure_hpa,
    TRY_CAST(coalesce((w -> 'dewpoint_c')::TEXT, '0') AS DOUBLE) AS dew_point_c,
    TRY_CAST(coalesce((w -> 'uv_index')::TEXT, '0') AS DOUBLE) AS uv_index,
    TRY_CAST(coalesce((w -> 'precipitation_mm')::TEXT, '0') AS DOUBLE) AS precipitation_mm,
    TRY_CAST(coalesce((w -> 'rain_mm')::TEXT, '0') AS DOUBLE) AS rain_mm,
    TRY_CAST(coalesce((w -> 'hourly_humidity')::TEXT, '50') AS DOUBLE) AS derived_humidity,
    TRY_CAST(coalesce((w -> 'current_wind_kmh')::TEXT, '10') AS DOUBLE) AS derived_wind
FROM (SELECT file_id, doc -> 'openmeteo' AS w FROM _snapshot_documents WHERE status = 'ok')
