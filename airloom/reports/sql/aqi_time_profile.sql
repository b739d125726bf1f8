WITH zoned AS (
    SELECT city, aqi, ts AT TIME ZONE coalesce(tz, 'UTC') AS clock,
        month(clock) % 12 // 3 AS s, (isodow(clock) > 5)::INT AS w, hour(clock) AS h
    FROM _indexed_readings LEFT JOIN cities USING (city)
)
SELECT coalesce(s, -1)::INT AS season, coalesce(w, -1) AS is_weekend,
    coalesce(h, -1)::INT AS local_hour, count(*) AS n_readings, count(DISTINCT city) AS n_cities,
    avg(aqi) AS mean_aqi, avg((aqi >= 151)::INT) AS unhealthy_share
FROM zoned
GROUP BY CUBE (s, w, h)
