WITH arrivals AS (
    SELECT reading_id, city, ts, max(ts) OVER (
        PARTITION BY city ORDER BY stored_at, reading_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_ts
    FROM readings
)
SELECT *, (epoch_us(newest_ts) - epoch_us(ts)) // 60000000 AS minutes_behind
FROM arrivals
WHERE ts < newest_ts - INTERVAL 3 HOUR
