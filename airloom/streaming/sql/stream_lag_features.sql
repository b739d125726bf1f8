SELECT
    reading_id, h[-1] AS aqi_lag_1h, h[-24] AS aqi_lag_24h,
    floor(list_avg(if(len(h) >= 6, h[-6:], NULL)) * 1e2 + 0.500001) / 1e2 AS aqi_rolling_6h_mean,
    floor(list_max(if(len(h) >= 24, h[-24:], NULL)) * 1e2 + 0.500001) / 1e2 AS aqi_rolling_24h_max,
    floor((h[-1] - h[-6]) / 6 * 1e4 + 0.500001) / 1e4 AS aqi_change_rate_6h
FROM _reading_history
