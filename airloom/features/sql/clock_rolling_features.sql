WITH pairs AS (
    SELECT r.city, r.ts, e.aqi, epoch_us(r.ts) - epoch_us(e.ts) AS age
    FROM _current_readings r
    LEFT JOIN _indexed_readings e
        ON e.city = r.city AND e.ts >= r.ts - INTERVAL 24 HOUR AND e.ts < r.ts
)
SELECT city, ts,
    floor(avg(aqi) FILTER (age <= 3 * 36e8) * 1e2 + 0.500001) / 1e2 AS mean_3h,
    floor(stddev_pop(aqi) FILTER (age <= 3 * 36e8) * 1e2 + 0.500001) / 1e2 AS std_3h,
    floor(avg(aqi) FILTER (age <= 6 * 36e8) * 1e2 + 0.500001) / 1e2 AS mean_6h,
    floor(avg(aqi) * 1e2 + 0.500001) / 1e2 AS mean_24h,
    floor(max(aqi) * 1e2 + 0.500001) / 1e2 AS max_24h,
    count(aqi) AS n_24h
FROM pairs
GROUP BY city, ts
