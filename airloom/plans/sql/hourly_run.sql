WITH runs AS (
    SELECT DISTINCT ON (run_id) run_id, city, fetched_at FROM _answers ORDER BY source DESC
), landed AS (
    SELECT run_id, w.city, w.fetched_at, aqi, pm25_iaqi,
        forecast_pm25[1].avg - coalesce(pm25_iaqi, 0) AS rise
    FROM _air_records JOIN _weather_records w USING (run_id)
), timeline AS (
    SELECT *, list(aqi) FILTER (aqi IS NOT NULL) OVER (
        PARTITION BY city ORDER BY ts, is_run, id ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING
    ) AS h
    FROM (
        SELECT city, ts, false AS is_run, reading_id AS id, aqi FROM _readings
        UNION ALL
        SELECT city, fetched_at, true, run_id, aqi FROM landed
    )
)
SELECT
    r.run_id, r.city, r.fetched_at AS "timestamp",
    if(l.run_id IS NULL, 'error', 'success') AS status, l.aqi, l.pm25_iaqi,
    floor((h[-1] - h[-2]) * 1e4 + 0.500001) / 1e4 AS aqi_change_rate_1h,
    if(abs(rise) <= 5, 0, sign(rise))::INT AS target_trend_direction
FROM runs r
LEFT JOIN landed l ON l.run_id = r.run_id
LEFT JOIN timeline t ON t.is_run AND t.id = r.run_id
