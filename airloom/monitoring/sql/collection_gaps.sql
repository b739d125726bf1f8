WITH covered AS (
    SELECT DISTINCT city, date_trunc('hour', ts) AS hour_start FROM readings
), stretches AS (
    SELECT city, hour_start + INTERVAL 1 HOUR AS gap_start,
        lead(hour_start) OVER (PARTITION BY city ORDER BY hour_start) AS resumes_at,
        max(hour_start) OVER () + INTERVAL 1 HOUR AS end_of_data
    FROM covered
)
SELECT city, gap_start, coalesce(resumes_at, end_of_data) AS gap_end,
    date_diff('hour', gap_start, gap_end) AS missed_hours, resumes_at IS NULL AS ongoing
FROM stretches
WHERE missed_hours > 0
