SELECT
    reading_id,
    hour(ts)::INT AS "hour", (isodow(ts) - 1)::INT AS day_of_week,
    month(ts)::INT AS "month", dayofyear(ts)::INT AS day_of_year,
    floor(sin(2 * pi() * hour(ts) / 24) * 1e6 + 0.500001) / 1e6 AS hour_sin,
    floor(cos(2 * pi() * hour(ts) / 24) * 1e6 + 0.500001) / 1e6 AS hour_cos,
    floor(sin(2 * pi() * month(ts) / 12) * 1e6 + 0.500001) / 1e6 AS month_sin,
    floor(cos(2 * pi() * month(ts) / 12) * 1e6 + 0.500001) / 1e6 AS month_cos,
    floor(sin(2 * pi() * dayofyear(ts) / 365) * 1e6 + 0.500001) / 1e6 AS doy_sin,
    floor(cos(2 * pi() * dayofyear(ts) / 365) * 1e6 + 0.500001) / 1e6 AS doy_cos,
    (isodow(ts) > 5)::INT AS is_weekend,
    (hour(ts) IN (7, 8, 9, 17, 18, 19))::INT AS is_peak_hour,
    (hour(ts) NOT BETWEEN 6 AND 21)::INT AS is_night,
    (month(ts) % 12 // 3)::INT AS season
FROM readings
