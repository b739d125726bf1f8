SELECT
    reading_id,
    floor(list_avg(if(len(h) >= 3, h[-3:], NULL)) * 1e2 + 0.500001) / 1e2 AS aqi_rolling_3h_mean,
    floor(list_stddev_pop(if(len(h) >= 3, h[-3:], NULL)) * 1e2 + 0.500001) / 1e2
        AS aqi_rolling_3h_std,
    floor(list_avg(if(len(h) >= 6, h[-6:], NULL)) * 1e2 + 0.500001) / 1e2 AS aqi_rolling_6h_mean,
    floor(list_avg(if(len(h) >= 24, h[-24:], NULL)) * 1e2 + 0.500001) / 1e2 AS aqi_rolling_24h_mean,
    floor(list_max(if(len(h) >= 24, h[-24:], NULL)) * 1e2 + 0.500001) / 1e2 AS aqi_rolling_24h_max
FROM _reading_history
