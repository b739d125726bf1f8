-- The 68-column row of every current snapshot, with the city's earlier ones as its history.
WITH moments AS (
    SELECT snapshot_id, city, fetched_at_utc AS ts,
        list(aqicn.aqi) FILTER (aqicn.aqi IS NOT NULL) OVER (
            PARTITION BY city ORDER BY fetched_at_utc ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING
        ) AS h
    FROM _current_snapshots
)
SELECT
    ts AS "timestamp", city,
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
    (month(ts) % 12 // 3)::INT AS season,
    f.* EXCLUDE (snapshot_id, humidity_range, humidity_variance),
    h[-1] AS aqi_lag_1h, h[-3] AS aqi_lag_3h, h[-6] AS aqi_lag_6h, h[-24] AS aqi_lag_24h,
    floor(list_avg(if(len(h) >= 3, h[-3:], NULL)) * 1e2 + 0.500001) / 1e2 AS aqi_rolling_3h_mean,
    floor(list_stddev_pop(if(len(h) >= 3, h[-3:], NULL)) * 1e2 + 0.500001) / 1e2
        AS aqi_rolling_3h_std,
    floor(list_avg(if(len(h) >= 6, h[-6:], NULL)) * 1e2 + 0.500001) / 1e2 AS aqi_rolling_6h_mean,
    floor(list_avg(if(len(h) >= 24, h[-24:], NULL)) * 1e2 + 0.500001) / 1e2 AS aqi_rolling_24h_mean,
    floor(list_max(if(len(h) >= 24, h[-24:], NULL)) * 1e2 + 0.500001) / 1e2 AS aqi_rolling_24h_max,
    floor((h[-1] - h[-2]) * 1e4 + 0.500001) / 1e4 AS aqi_change_rate_1h,
    floor((h[-1] - h[-6]) / 6 * 1e4 + 0.500001) / 1e4 AS aqi_change_rate_6h,
    floor((h[-1] - h[-24]) / 24 * 1e4 + 0.500001) / 1e4 AS aqi_change_rate_24h
FROM moments JOIN _snapshot_features f USING (snapshot_id)
