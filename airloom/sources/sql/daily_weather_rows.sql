SELECT
    snapshot_id, (i - 1)::INT AS pos, city,
    TRY_CAST(regexp_extract(d.time[i], '^\d{4}-\d\d-\d\d$') AS DATE) AS forecast_date,
    d.temperature_2m_max[i] AS temp_max_c, d.temperature_2m_min[i] AS temp_min_c,
    d.precipitation_sum[i] AS precipitation_mm, d.windspeed_10m_max[i] AS wind_max_kmh,
    d.uv_index_max[i] AS uv_max, d.sunrise[i] AS sunrise, d.sunset[i] AS sunset
FROM (
    SELECT *, openmeteo.daily AS d, generate_subscripts(openmeteo.daily.time, 1) AS i
    FROM _snapshots
)
