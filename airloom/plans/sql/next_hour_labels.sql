WITH firsts AS (
    SELECT city, date_trunc('hour', ts) AS hour_start, min(ts) AS label_ts,
        arg_min(aqi, ts) AS next_aqi
    FROM _indexed_readings
    GROUP BY ALL
)
SELECT r.city, ts, aqi, label_ts, next_aqi, category AS next_category
FROM _current_readings r
LEFT JOIN firsts f ON f.city = r.city AND hour_start = date_trunc('hour', ts) + INTERVAL 1 HOUR
LEFT JOIN _categories ON trunc(next_aqi) BETWEEN low AND high
