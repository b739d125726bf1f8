SELECT city, "timestamp", aqi, aqi_cat_label, pm25_iaqi, temp_c, aqi_change_rate_1h,
    target_trend_direction,
    count(*) OVER (PARTITION BY city) AS city_rows, count(*) OVER () AS total_rows
FROM _feature_rows
QUALIFY "timestamp" = max("timestamp") OVER (PARTITION BY city)
