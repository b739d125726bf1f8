WITH timed AS (
    SELECT *, date_trunc('hour', ts) AS hour_start FROM _indexed_readings
), unhealthy AS (
    SELECT city, hour_start,
        hour_start - to_hours(row_number() OVER (PARTITION BY city ORDER BY hour_start)) AS episode
    FROM (SELECT DISTINCT city, hour_start FROM timed WHERE aqi >= 151)
)
SELECT city, min(hour_start) AS start_hour, max(hour_start) AS last_hour,
    count(DISTINCT hour_start) AS n_hours, max(aqi) AS peak_aqi,
    first(ts ORDER BY aqi DESC, ts) AS peak_ts, avg(aqi) AS mean_aqi
FROM timed JOIN unhealthy USING (city, hour_start)
GROUP BY city, episode
HAVING n_hours >= 3
