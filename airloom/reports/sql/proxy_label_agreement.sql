WITH days AS (
    SELECT city, fetched_at_utc::DATE AS dt, floor(avg(aqicn.aqi) * 1e2 + 0.500001) / 1e2 AS level
    FROM _current_snapshots
    GROUP BY ALL
), cells AS (
    SELECT p.category AS proxy_category, a.category AS actual_category, count(*) AS n_snapshots
    FROM _current_snapshots s
    JOIN days d ON d.city = s.city AND dt = fetched_at_utc::DATE + 1
    JOIN _categories p ON trunc(nullif(aqicn.forecast_pm25[1].avg, 0)) BETWEEN p.low AND p.high
    JOIN _categories a ON trunc(level) BETWEEN a.low AND a.high
    GROUP BY ALL
)
SELECT *, n_snapshots / sum(n_snapshots) OVER () AS share FROM cells
