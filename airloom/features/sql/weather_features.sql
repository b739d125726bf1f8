SELECT snapshot_id, temp_c, humidity_pct, windspeed_kmh, winddir_deg, windgusts_kmh, pressure_hpa,
    uv_index, dew_point_c, cloudcover_pct, visibility_m, precipitation_mm, rain_mm, weathercode
FROM _snapshot_features
