WITH punctual AS (
    SELECT reading_id, list(aqi) FILTER (aqi IS NOT NULL) OVER (
        PARTITION BY city ORDER BY ts, reading_id ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING
    ) AS was
    FROM _readings
    WHERE stored_at <= ts + INTERVAL 3 HOUR
)
SELECT r.reading_id, city, ts, if(p.reading_id IS NULL, 'inserted', 'updated') AS action,
    h[-1] AS aqi_lag_1h, h[-3] AS aqi_lag_3h, h[-6] AS aqi_lag_6h, h[-24] AS aqi_lag_24h
FROM _reading_history r LEFT JOIN punctual p ON p.reading_id = r.reading_id
WHERE p.reading_id IS NULL
    OR [h[-1], h[-3], h[-6], h[-24]] IS DISTINCT FROM [was[-1], was[-3], was[-6], was[-24]]
