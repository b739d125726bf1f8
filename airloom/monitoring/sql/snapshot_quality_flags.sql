WITH flagged AS (
    SELECT snapshot_id, unnest([
        if(a.aqi IS NULL, 'aqi_missing', NULL),
        if(a.aqi < 0 OR a.aqi > 500, 'aqi_out_of_range', NULL),
        if(len(a.forecast_pm25) > 0, NULL, 'forecast_missing'),
        if(w.hourly_humidity IS NULL, 'humidity_missing', NULL),
        if(w.current_wind_kmh IS NULL, 'wind_missing', NULL),
        if(list_count(w.hourly_temps) = greatest(len(w.hourly_temps), 2), NULL, 'temps_unusable'),
        if(list_count(w.hourly_winds) = greatest(len(w.hourly_winds), 2), NULL, 'winds_unusable')
    ]) AS flag, city
    FROM (SELECT snapshot_id, city, aqicn AS a, openmeteo AS w FROM _snapshots)
)
SELECT * FROM flagged WHERE flag IS NOT NULL
