-- Each log entry once, with the id of the landing entry that opened its run.
SELECT *, last_value(CASE WHEN stage = 'stage1' THEN entry_id END IGNORE NULLS)
    OVER (PARTITION BY collector_id ORDER BY ts, entry_id) AS run
FROM (SELECT DISTINCT * FROM run_log)
QUALIFY run IS NOT NULL
