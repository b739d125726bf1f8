WITH pairs AS (
    SELECT b.hour_start::DATE AS dt, a.aqi AS x, b.aqi AS y
    FROM _hourly_index a
    JOIN _hourly_index b ON b.city = a.city AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
), fits AS (
    SELECT days.dt, count(*) AS n_train, regr_intercept(y, x) AS intercept,
        regr_slope(y, x) AS slope
    FROM (SELECT DISTINCT dt FROM pairs) days JOIN pairs ON pairs.dt < days.dt
    GROUP BY days.dt
    HAVING count(*) >= 100 AND min(x) < max(x)
)
SELECT dt, n_train, count(*) AS n_test, intercept, slope,
    avg(abs(intercept + slope * x - y)) AS model_mae, avg(abs(x - y)) AS persistence_mae
FROM pairs JOIN fits USING (dt)
GROUP BY ALL
