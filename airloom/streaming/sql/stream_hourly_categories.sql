SELECT date_trunc('hour', ts) AS hour_start, coalesce(category, -1) AS category,
    count(*) AS n_readings, count(DISTINCT city) AS n_cities,
    avg(aqi) AS mean_aqi, max(aqi) AS max_aqi
FROM _readings LEFT JOIN _categories ON trunc(aqi) BETWEEN low AND high
GROUP BY ALL
