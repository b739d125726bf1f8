-- The good lines with their 21 measured columns.
SELECT
    collector_id, folder, width, file_id, line_no, "timestamp", city,
    max(number) FILTER (name = 'temp_c') AS temp_c,
    max(number) FILTER (name = 'humidity_pct') AS humidity_pct,
    max(number) FILTER (name = 'windspeed_kmh') AS windspeed_kmh,
    max(number) FILTER (name = 'winddir_deg') AS winddir_deg,
    max(number) FILTER (name = 'windgusts_kmh') AS windgusts_kmh,
    max(number) FILTER (name = 'pressure_hpa') AS pressure_hpa,
    max(number) FILTER (name = 'uv_index') AS uv_index,
    max(number) FILTER (name = 'dew_point_c') AS dew_point_c,
    max(number) FILTER (name = 'cloudcover_pct') AS cloudcover_pct,
    max(number) FILTER (name = 'visibility_m') AS visibility_m,
    max(number) FILTER (name = 'precipitation_mm') AS precipitation_mm,
    max(number) FILTER (name = 'rain_mm') AS rain_mm,
    TRY_CAST(max(number) FILTER (name = 'weathercode' AND number % 1 = 0) AS BIGINT) AS weathercode,
    max(number) FILTER (name = 'aqi') AS aqi,
    max(field) FILTER (name = 'dominant_poll' AND field <> '') AS dominant_poll,
    max(number) FILTER (name = 'pm25_iaqi') AS pm25_iaqi,
    max(number) FILTER (name = 'pm10_iaqi') AS pm10_iaqi,
    max(number) FILTER (name = 'no2_iaqi') AS no2_iaqi,
    max(number) FILTER (name = 'o3_iaqi') AS o3_iaqi,
    max(number) FILTER (name = 'co_iaqi') AS co_iaqi,
    max(number) FILTER (name = 'so2_iaqi') AS so2_iaqi
FROM _csv_cells
GROUP BY ALL
