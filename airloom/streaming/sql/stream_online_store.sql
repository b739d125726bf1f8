SELECT DISTINCT ON (city) city, reading_id, ts, aqi, coalesce(category, -1) AS aqi_cat_ordinal,
    pm25_iaqi, temp_c, humidity_pct, windspeed_kmh
FROM _readings LEFT JOIN _categories ON trunc(aqi) BETWEEN low AND high
ORDER BY ts DESC, stored_at DESC, reading_id DESC
