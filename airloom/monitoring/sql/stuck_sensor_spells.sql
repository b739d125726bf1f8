-- Within a spell, a reading's position in its city and among its equals rise in step.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY ts)
        - row_number() OVER (PARTITION BY city, aqi, pm25_iaqi, pm10_iaqi ORDER BY ts) AS spell
    FROM _current_readings
)
SELECT city, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings, aqi
FROM numbered
WHERE aqi IS NOT NULL
GROUP BY city, aqi, pm25_iaqi, pm10_iaqi, spell
HAVING count(*) >= 6
