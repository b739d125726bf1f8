WITH tall AS (
    SELECT city, feature, v, ts >= TIMESTAMPTZ '2025-03-09 00:00:00+00' AS recent
    FROM _current_readings UNPIVOT (v FOR feature IN (aqi, temp_c, humidity_pct, windspeed_kmh))
), shares AS (
    SELECT *,
        count_if(recent) OVER (series ORDER BY v) / count_if(recent) OVER series
        - count_if(NOT recent) OVER (series ORDER BY v) / count_if(NOT recent) OVER series AS gap
    FROM tall
    WINDOW series AS (PARTITION BY city, feature)
)
SELECT city, feature,
    count(*) FILTER (NOT recent) AS n_earlier, count(*) FILTER (recent) AS n_recent,
    avg(v) FILTER (recent) - avg(v) FILTER (NOT recent) AS mean_shift, max(abs(gap)) AS distance
FROM shares
GROUP BY ALL
HAVING least(n_earlier, n_recent) >= 24
