WITH newest AS (
    SELECT DISTINCT ON (city) * FROM _feature_rows ORDER BY "timestamp" DESC
), history AS (
    SELECT city,
        [v FOR v IN list(r.aqi ORDER BY ts DESC, reading_id DESC)[:48] IF v IS NOT NULL] AS back
    FROM newest JOIN _readings r USING (city)
    WHERE ts < "timestamp"
    GROUP BY city
)
SELECT city, "timestamp", aqi, pm25_iaqi, temp_c, "hour", hour_sin, is_peak_hour, season,
    floor((back[1] - back[2]) * 1e4 + 0.500001) / 1e4 AS aqi_change_rate_1h,
    pollution_accumulation_idx, target_trend_direction
FROM newest LEFT JOIN history USING (city)
