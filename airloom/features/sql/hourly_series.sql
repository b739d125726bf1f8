WITH observed AS (
    SELECT *, lead(hour_start) OVER (PARTITION BY city ORDER BY hour_start) AS next_observed
    FROM _hourly_index
)
SELECT city, o.hour_start + to_hours(age) AS hour_start, aqi, age::INT AS age_hours,
    if(age = 0, n_readings, 0) AS n_readings
FROM (SELECT *, unnest(range(7)) AS age FROM observed) o
WHERE age = 0 OR o.hour_start + to_hours(age) < next_observed
