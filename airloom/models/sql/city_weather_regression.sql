-- With the covariances of the inputs as vectors t, h and w, each slope is a ratio of two volumes.
WITH complete AS (
    SELECT city, aqi, temp_c AS x1, humidity_pct AS x2, windspeed_kmh AS x3
    FROM _indexed_readings
    WHERE temp_c + humidity_pct + windspeed_kmh IS NOT NULL
), moments AS (
    SELECT city, avg(aqi) AS level, [avg(x1), avg(x2), avg(x3)] AS means,
        array_value(var_pop(x1), covar_pop(x1, x2), covar_pop(x1, x3)) AS t,
        array_value(covar_pop(x2, x1), var_pop(x2), covar_pop(x2, x3)) AS h,
        array_value(covar_pop(x3, x1), covar_pop(x3, x2), var_pop(x3)) AS w,
        array_value(covar_pop(aqi, x1), covar_pop(aqi, x2), covar_pop(aqi, x3)) AS y
    FROM complete
    GROUP BY city
    HAVING count(*) >= 48
), fits AS (
    SELECT city,
        array_inner_product(t, array_cross_product(h, w)) AS volume,
        CASE WHEN volume > 1e-12 * t[1] * h[2] * w[3] THEN volume END AS base,
        array_inner_product(y, array_cross_product(h, w)) / base AS b_temp,
        array_inner_product(t, array_cross_product(y, w)) / base AS b_humidity,
        array_inner_product(t, array_cross_product(h, y)) / base AS b_wind,
        level - b_temp * means[1] - b_humidity * means[2] - b_wind * means[3] AS intercept
    FROM moments
)
SELECT city, count(*) AS n_readings, intercept, b_temp, b_humidity, b_wind,
    sqrt(avg(pow(intercept + b_temp * x1 + b_humidity * x2 + b_wind * x3 - aqi, 2))) AS rmse
FROM complete JOIN fits USING (city)
GROUP BY ALL
