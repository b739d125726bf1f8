WITH dated AS (
    SELECT snapshot_id, aqicn.forecast_pm25 AS entries, coalesce(aqicn.pm25_iaqi, 0) AS dust,
        (fetched_at_utc AT TIME ZONE coalesce(tz, 'UTC'))::DATE AS local_date
    FROM _snapshots LEFT JOIN cities USING (city)
), matched AS (
    SELECT *,
        [e.avg FOR e IN entries IF e.day = (local_date + 1)::TEXT][1] AS pm25_day1,
        [e.avg FOR e IN entries IF e.day = (local_date + 2)::TEXT][1] AS pm25_day2
    FROM dated
)
SELECT snapshot_id, local_date, pm25_day1, pm25_day2,
    c1.category AS cat_day1, c2.category AS cat_day2,
    if(abs(pm25_day1 - dust) <= 5, 0, sign(pm25_day1 - dust))::INT AS trend_direction
FROM matched
LEFT JOIN _categories c1 ON trunc(nullif(pm25_day1, 0)) BETWEEN c1.low AND c1.high
LEFT JOIN _categories c2 ON trunc(nullif(pm25_day2, 0)) BETWEEN c2.low AND c2.high
