WITH progress AS (
    SELECT run, list(stage) FILTER (status = 'success') AS done FROM _run_entries GROUP BY run
), unfinished AS (
    SELECT entry_id, collector_id, ts AS landed_at,
        if(list_contains(done, 'stage2'), 'stage3', 'stage2') AS resume_stage,
        regexp_extract(detail, '[^/\\]*$') AS file_name
    FROM _run_entries JOIN progress USING (run)
    WHERE entry_id = run AND status = 'success' AND NOT list_contains(done, 'stage3')
), files AS (
    SELECT DISTINCT ON (collector_id, file_name) * FROM _snapshot_documents ORDER BY file_id DESC
)
SELECT unfinished.*, file_id,
    CASE WHEN file_id IS NULL THEN 'missing' WHEN status = 'ok' THEN 'stored' ELSE 'unusable' END
        AS outcome
FROM unfinished LEFT JOIN files USING (collector_id, file_name)
