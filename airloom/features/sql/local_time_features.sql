WITH zoned AS (
    SELECT reading_id, coalesce(tz, 'UTC') AS zone, ts AT TIME ZONE coalesce(tz, 'UTC') AS clock
    FROM readings LEFT JOIN cities USING (city)
)
SELECT
    reading_id, zone AS tz, clock::DATE AS local_date, hour(clock)::INT AS local_hour,
    (isodow(clock) - 1)::INT AS day_of_week,
    floor(sin(2 * pi() * day_of_week / 7) * 1e6 + 0.500001) / 1e6 AS dow_sin,
    floor(cos(2 * pi() * day_of_week / 7) * 1e6 + 0.500001) / 1e6 AS dow_cos,
    (isodow(clock) > 5)::INT AS is_weekend,
    (local_hour IN (7, 8, 9, 17, 18, 19))::INT AS is_peak_hour,
    (local_hour NOT BETWEEN 6 AND 21)::INT AS is_night
FROM zoned
