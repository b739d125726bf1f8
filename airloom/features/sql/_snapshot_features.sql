-- The features and targets that each snapshot yields without calendar or history.
WITH inputs AS (
    SELECT
        snapshot_id, aqicn AS a, openmeteo AS w,
        coalesce(nullif(openmeteo.current_temp_c, 0), openmeteo.hourly_temp_c) AS t,
        coalesce(nullif(openmeteo.current_wind_kmh, 0), openmeteo.windspeed_kmh) AS v,
        t * 9 / 5 + 32 AS f,
        openmeteo.hourly_humidity AS r,
        openmeteo.current_wind_kmh AS wind,
        coalesce(aqicn.pm25_iaqi, 0) AS dust,
        coalesce(aqicn.aqi, 0) AS level,
        aqicn.forecast_pm25[1].avg AS day1,
        aqicn.forecast_pm25[2].avg AS day2,
        [
            CASE WHEN len(l) >= 2 AND list_count(l) = len(l) THEN l END
            FOR l IN [openmeteo.hourly_temps, openmeteo.hourly_winds, openmeteo.hourly_humidity_arr]
        ] AS series
    FROM _snapshots
)
SELECT
    snapshot_id,
    t AS temp_c, r AS humidity_pct, v AS windspeed_kmh,
    coalesce(nullif(w.winddir_deg, 0), w.current_wind_dir) AS winddir_deg,
    w.windgusts_kmh, w.pressure_hpa, w.uv_index, w.dewpoint_c AS dew_point_c, w.cloudcover_pct,
    w.visibility_m, w.precipitation_mm, w.rain_mm,
    CASE WHEN t > 27 THEN floor((
        -42.379 + 2.04901523 * f + 10.14333127 * r - 0.22475541 * f * r - 0.00683783 * f * f
        - 0.05481717 * r * r + 0.00122874 * f * f * r + 0.00085282 * f * r * r
        - 0.00000199 * f * f * r * r - 32
    ) * 5 / 9 * 1e2 + 0.500001) / 1e2 END AS heat_index_c,
    CASE WHEN t < 10 AND v > 4.8 THEN floor(
        (13.12 + 0.6215 * t + (0.3965 * t - 11.37) * pow(v, 0.16)) * 1e2 + 0.500001
    ) / 1e2 END AS wind_chill_c,
    floor((w.apparent_temp_c - t) * 1e2 + 0.500001) / 1e2 AS apparent_temp_delta,
    w.weathercode,
    a.aqi, a.dominant_pollutant AS dominant_poll,
    a.pm25_iaqi, a.pm10_iaqi, a.no2_iaqi, a.o3_iaqi, a.co_iaqi, a.so2_iaqi,
    if(a.aqi IS NULL, -1, c0.category) AS aqi_cat_ordinal,
    if(a.aqi IS NULL, 'Unknown', c0.label) AS aqi_cat_label,
    floor(dust * (1 + r / 100) / if(wind < 0.1, 0.1, wind) * 1e4 + 0.500001) / 1e4
        AS pollution_accumulation_idx,
    floor(wind / greatest(level, 1) * 100 * 1e4 + 0.500001) / 1e4 AS ventilation_idx,
    floor(r * dust / 100 * 1e4 + 0.500001) / 1e4 AS humidity_pm25_interaction,
    floor(coalesce(w.uv_index * a.o3_iaqi, 0) * 1e4 + 0.500001) / 1e4 AS uv_o3_interaction,
    floor((list_max(series[1]) - list_min(series[1])) * 1e2 + 0.500001) / 1e2 AS temp_range_c,
    floor(list_var_pop(series[1]) * 1e4 + 0.500001) / 1e4 AS temp_variance,
    floor(list_var_pop(series[2]) * 1e4 + 0.500001) / 1e4 AS wind_variance,
    floor((list_max(series[3]) - list_min(series[3])) * 1e2 + 0.500001) / 1e2 AS humidity_range,
    floor(list_var_pop(series[3]) * 1e4 + 0.500001) / 1e4 AS humidity_variance,
    level AS target_aqi_current, c0.category AS target_aqi_cat_current,
    day1 AS target_pm25_day1_avg, c1.category AS target_aqi_cat_day1,
    day2 AS target_pm25_day2_avg, c2.category AS target_aqi_cat_day2,
    if(abs(day1 - dust) <= 5, 0, sign(day1 - dust))::INT AS target_trend_direction
FROM inputs
LEFT JOIN _categories c0 ON trunc(level) BETWEEN c0.low AND c0.high
LEFT JOIN _categories c1 ON trunc(nullif(day1, 0)) BETWEEN c1.low AND c1.high
LEFT JOIN _categories c2 ON trunc(nullif(day2, 0)) BETWEEN c2.low AND c2.high
