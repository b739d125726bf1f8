SELECT city, "timestamp", "hour", temp_c, humidity_pct, pm25_iaqi, aqi_lag_1h,
    target_aqi_current, target_aqi_cat_current, target_trend_direction
FROM _feature_rows
