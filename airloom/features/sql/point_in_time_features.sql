SELECT DISTINCT ON (r.city, r.ts)
    r.city, r.ts, k.reading_id AS known_reading_id, k.ts AS known_ts, k.aqi AS known_aqi,
    k.temp_c AS known_temp_c, k.windspeed_kmh AS known_windspeed_kmh
FROM _current_readings r
LEFT JOIN _readings k ON k.city = r.city AND k.ts < r.ts AND k.stored_at <= r.ts
ORDER BY k.ts DESC, k.stored_at DESC, k.reading_id DESC
