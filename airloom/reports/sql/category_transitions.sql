WITH hours AS (
    SELECT city, date_trunc('hour', ts) AS hour_start, arg_max(category, ts) AS category
    FROM _indexed_readings JOIN _categories ON trunc(aqi) BETWEEN low AND high
    GROUP BY 1, 2
), pairs AS (
    SELECT horizon_hours, a.category AS from_category, b.category AS to_category,
        count(*) AS n_pairs
    FROM (SELECT *, unnest([1, 6, 24]) AS horizon_hours FROM hours) a
    JOIN hours b ON b.city = a.city AND b.hour_start = a.hour_start + to_hours(horizon_hours)
    GROUP BY ALL
)
SELECT *, n_pairs / sum(n_pairs) OVER (PARTITION BY horizon_hours, from_category) AS share
FROM pairs
