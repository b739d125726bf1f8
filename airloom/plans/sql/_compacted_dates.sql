-- The numbers of files depend on the layout and are left out.
SELECT dt, rows_before, rows_after, n_cities, n_aqi, sum_aqi
FROM (SELECT ts::DATE AS dt, count(*) AS rows_before FROM _readings GROUP BY dt)
JOIN (
    SELECT ts::DATE AS dt, count(*) AS rows_after, count(DISTINCT city) AS n_cities,
        count(aqi) AS n_aqi, sum(aqi) AS sum_aqi
    FROM _current_readings
    GROUP BY dt
) USING (dt)
