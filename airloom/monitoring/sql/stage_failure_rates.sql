WITH entries AS (
    SELECT DISTINCT *, ts::DATE AS dt FROM run_log
), totals AS (
    SELECT dt, stage, count(*) AS n_entries, count(*) FILTER (status = 'error') AS n_errors,
        n_errors / n_entries AS error_rate,
        count(DISTINCT collector_id) FILTER (status = 'error') AS n_failing_collectors
    FROM entries
    GROUP BY dt, stage
), messages AS (
    SELECT dt, stage, split_part(detail, chr(10), 1) AS message, count(*) AS n
    FROM entries
    WHERE status = 'error'
    GROUP BY ALL
)
SELECT DISTINCT ON (dt, stage) totals.*, message AS top_message, coalesce(n, 0) AS top_count
FROM totals LEFT JOIN messages USING (dt, stage)
ORDER BY n DESC, message
