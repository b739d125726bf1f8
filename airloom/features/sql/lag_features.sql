SELECT reading_id, city, ts,
    h[-1] AS aqi_lag_1h, h[-3] AS aqi_lag_3h, h[-6] AS aqi_lag_6h, h[-24] AS aqi_lag_24h
FROM _reading_history
