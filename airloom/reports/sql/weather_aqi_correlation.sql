WITH hours AS (
    SELECT city, date_trunc('hour', ts) AS hour_start,
        avg(COLUMNS(['aqi', 'temp_c', 'humidity_pct', 'windspeed_kmh', 'pressure_hpa']))
    FROM _current_readings
    GROUP BY ALL
), weather AS (
    SELECT city, hour_start, feature, v, unnest([0, 1, 6, 24]) AS lead_hours
    FROM hours UNPIVOT (v FOR feature IN (temp_c, humidity_pct, windspeed_kmh, pressure_hpa))
)
SELECT w.city, feature, lead_hours, count(*) AS n_pairs,
    CASE WHEN least(var_pop(v), var_pop(aqi)) >= 1e-9 THEN corr(v, aqi) END AS correlation
FROM weather w
JOIN hours later ON later.city = w.city AND later.hour_start = w.hour_start + to_hours(lead_hours)
WHERE aqi IS NOT NULL
GROUP BY ALL
HAVING n_pairs >= 24
