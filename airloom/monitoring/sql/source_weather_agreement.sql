WITH differences AS (
    SELECT city, unnest(['temperature', 'humidity', 'pressure']) AS measure, unnest([
        aqicn.temperature_c - openmeteo.current_temp_c,
        aqicn.humidity_pct - openmeteo.hourly_humidity,
        aqicn.pressure_hpa - openmeteo.pressure_hpa
    ]) AS difference
    FROM _current_snapshots
)
SELECT city, measure, count(*) AS n_pairs, avg(difference) AS bias,
    avg(abs(difference)) AS mean_abs_diff, max(abs(difference)) AS max_abs_diff
FROM differences
WHERE difference IS NOT NULL
GROUP BY ALL
