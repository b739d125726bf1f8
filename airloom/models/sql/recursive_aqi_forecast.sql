WITH RECURSIVE series AS (
    SELECT h0.city, h0.hour_start, h0.aqi AS y, h1.aqi AS x1, h2.aqi AS x2
    FROM _hourly_index h0
    JOIN _hourly_index h1 ON h1.city = h0.city AND h1.hour_start = h0.hour_start - INTERVAL 1 HOUR
    LEFT JOIN _hourly_index h2
        ON h2.city = h0.city AND h2.hour_start = h0.hour_start - INTERVAL 2 HOUR
), fits AS (
    SELECT city,
        var_pop(x1) * var_pop(x2) - pow(covar_pop(x1, x2), 2) AS base,
        (covar_pop(y, x1) * var_pop(x2) - covar_pop(y, x2) * covar_pop(x1, x2)) / base AS b,
        (covar_pop(y, x2) * var_pop(x1) - covar_pop(y, x1) * covar_pop(x1, x2)) / base AS c,
        avg(y) - b * avg(x1) - c * avg(x2) AS a
    FROM series
    WHERE x2 IS NOT NULL
    GROUP BY city
    HAVING count(*) >= 48 AND base > 1e-12 * var_pop(x1) * var_pop(x2)
), path AS (
    SELECT city, 0 AS step, max(hour_start) AS forecast_hour,
        arg_max(y, hour_start) AS predicted_aqi, arg_max(x1, hour_start) AS previous
    FROM series
    GROUP BY city
    UNION ALL
    SELECT city, step + 1, forecast_hour + INTERVAL 1 HOUR,
        least(greatest(a + b * predicted_aqi + c * previous, 0), 500), predicted_aqi
    FROM path JOIN fits USING (city)
    WHERE step < 72
)
SELECT * EXCLUDE (previous) FROM path WHERE step > 0
