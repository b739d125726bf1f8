SELECT city, ts, reading_id, stored_at, first_stored_at, n_versions, aqi, pm25_iaqi, temp_c
FROM _current_readings
JOIN (
    SELECT city, ts, min(stored_at) AS first_stored_at, count(*) AS n_versions
    FROM readings
    GROUP BY ALL
) USING (city, ts)
