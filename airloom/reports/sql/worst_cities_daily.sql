WITH days AS (
    SELECT ts::DATE AS dt, city, floor(avg(aqi) * 1e2 + 0.500001) / 1e2 AS mean_aqi,
        count(DISTINCT hour(ts))::INT AS n_hours
    FROM _indexed_readings
    GROUP BY ALL
)
SELECT dt, (row_number() OVER (PARTITION BY dt ORDER BY mean_aqi DESC, city))::INT AS place,
    city, mean_aqi, n_hours
FROM days
WHERE n_hours >= 12
QUALIFY place <= 10
