WITH timed AS (
    SELECT city, ts, list(ts) FILTER (aqi IS NOT NULL) OVER (
        PARTITION BY city ORDER BY ts, reading_id ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING
    ) AS times
    FROM _readings
), ages AS (
    SELECT city, lag_hours, epoch_us(ts) - epoch_us(times[-lag_hours]) AS age
    FROM (SELECT *, unnest([1, 3, 6, 24]) AS lag_hours FROM timed)
)
SELECT city, lag_hours, count(*) AS n_rows, avg(age) / 36e8 AS mean_age_hours,
    max(age) / 36e8 AS max_age_hours,
    avg((abs(age - lag_hours * 36e8) <= 18e8)::INT) AS on_time_share
FROM ages
WHERE age IS NOT NULL
GROUP BY ALL
