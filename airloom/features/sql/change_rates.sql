SELECT
    reading_id,
    floor((h[-1] - h[-2]) * 1e4 + 0.500001) / 1e4 AS aqi_change_rate_1h,
    floor((h[-1] - h[-6]) / 6 * 1e4 + 0.500001) / 1e4 AS aqi_change_rate_6h,
    floor((h[-1] - h[-24]) / 24 * 1e4 + 0.500001) / 1e4 AS aqi_change_rate_24h,
    floor((aqi - h[-1]) * 1e4 + 0.500001) / 1e4 AS aqi_change_rate_1h_incl_now,
    floor((aqi - h[-6]) / 6 * 1e4 + 0.500001) / 1e4 AS aqi_change_rate_6h_incl_now
FROM _reading_history
