WITH observed AS (
    SELECT city, fetched_at_utc::DATE AS dt, avg(aqicn.pm25_iaqi) AS dust
    FROM _current_snapshots
    GROUP BY ALL
), forecasts AS (
    SELECT city, fetched_at_utc::DATE AS issued, unnest(aqicn.forecast_pm25) AS e
    FROM _current_snapshots
), errors AS (
    SELECT (dt - issued)::INT AS lead_days, e.avg - dust AS miss
    FROM forecasts f JOIN observed o ON o.city = f.city AND dt::TEXT = e.day
)
SELECT lead_days, count(*) AS n_forecasts, avg(miss) AS bias, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM errors
WHERE miss IS NOT NULL
GROUP BY lead_days
