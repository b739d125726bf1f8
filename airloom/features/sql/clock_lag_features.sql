WITH pairs AS (
    SELECT r.city, r.ts, e.aqi, epoch_us(r.ts) - epoch_us(e.ts) AS age
    FROM _current_readings r
    LEFT JOIN _indexed_readings e
        ON e.city = r.city AND e.ts BETWEEN r.ts - INTERVAL 25 HOUR AND r.ts
)
SELECT city, ts,
    arg_min(aqi, age) FILTER (age BETWEEN 1 * 36e8 AND 2 * 36e8) AS aqi_1h_ago,
    arg_min(aqi, age) FILTER (age BETWEEN 3 * 36e8 AND 4 * 36e8) AS aqi_3h_ago,
    arg_min(aqi, age) FILTER (age BETWEEN 6 * 36e8 AND 7 * 36e8) AS aqi_6h_ago,
    arg_min(aqi, age) FILTER (age BETWEEN 24 * 36e8 AND 25 * 36e8) AS aqi_24h_ago
FROM pairs
GROUP BY ALL
