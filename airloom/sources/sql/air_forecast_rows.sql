WITH lists AS (
    SELECT *, unnest(['pm25', 'o3', 'uvi']) AS pollutant,
        unnest([aqicn.forecast_pm25, aqicn.forecast_o3, aqicn.forecast_uvi]) AS entries
    FROM _snapshots
)
SELECT
    snapshot_id, pollutant, (i - 1)::INT AS pos, city,
    TRY_CAST(regexp_extract(e.day, '^\d{4}-\d\d-\d\d$') AS DATE) AS forecast_date,
    (forecast_date - fetched_at_utc::DATE)::INT AS lead_days,
    e.avg AS avg_value, e.min AS min_value, e.max AS max_value
FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS i FROM lists)
