WITH stored AS (
    SELECT load_no, city, fetched_at_utc AS "timestamp", aqicn.aqi AS aqi
    FROM _snapshots, (VALUES (1), (2)) loads(load_no)
    WHERE load_no = 2 OR fetched_at_utc < TIMESTAMPTZ '2025-03-17 00:00:00Z'
    QUALIFY row_number() OVER (
        PARTITION BY load_no, city, fetched_at_utc
        ORDER BY if(load_no = 1, snapshot_id, NULL), snapshot_id DESC
    ) = 1
), lagged AS (
    SELECT *, last_value(aqi IGNORE NULLS) OVER (
        PARTITION BY load_no, city ORDER BY "timestamp" ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING
    ) AS aqi_lag_1h
    FROM stored
)
SELECT load_no, city, count(*) AS store_rows, count(*) AS view_rows,
    max("timestamp") AS last_timestamp, sum(coalesce(aqi, 0)) AS sum_target_aqi,
    sum(aqi_lag_1h) AS sum_lag_1h
FROM lagged
GROUP BY load_no, city
