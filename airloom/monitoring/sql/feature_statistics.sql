WITH measures AS (
    SELECT * EXCLUDE (reading_id, city, ts, stored_at, weathercode, dominant_poll)
    FROM _current_readings
)
SELECT feature, count(v) AS n_values, count(*) - count(v) AS n_missing, min(v) AS min_value,
    max(v) AS max_value, avg(v) AS mean_value, stddev_pop(v) AS std_value, median(v) AS median_value
FROM measures UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))
GROUP BY feature
