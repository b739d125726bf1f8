SELECT ts::DATE AS dt, count(*) AS n_rows, count(*) AS n_backup_rows,
    count(DISTINCT city) AS n_cities, count(aqi) AS n_aqi, sum(aqi) AS sum_aqi,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM _readings
GROUP BY ALL
