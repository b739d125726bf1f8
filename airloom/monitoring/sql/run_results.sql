WITH runs AS (
    SELECT run AS entry_id, collector_id, min(ts) AS started_at,
        last(stage ORDER BY ts, e.entry_id) AS last_stage,
        bool_or(status = 'error') AS failed,
        (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds,
        first(detail ORDER BY ts, e.entry_id) FILTER (stage = 'stage3' AND status = 'success')
            AS receipt
    FROM _run_entries e
    GROUP BY run, collector_id
)
SELECT
    entry_id, collector_id, started_at, last_stage,
    CASE WHEN failed THEN 'failed' WHEN receipt IS NULL THEN 'stopped' ELSE 'complete' END
        AS outcome,
    seconds,
    CASE (doc -> '$.store_upload')::TEXT WHEN 'true' THEN true WHEN 'false' THEN false END
        AS store_upload,
    CASE WHEN json_type(doc, '$.feature_count') LIKE '%INT'
        THEN TRY_CAST(doc ->> '$.feature_count' AS INT) END AS feature_count
FROM (SELECT *, CASE WHEN json_valid(receipt) THEN receipt::JSON END AS doc FROM runs)
