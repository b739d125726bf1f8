SELECT entry_id, collector_id,
    (row_number() OVER (PARTITION BY collector_id ORDER BY ts DESC, entry_id DESC))::INT AS recency,
    ts, stage, status, detail
FROM (SELECT DISTINCT * FROM run_log)
QUALIFY recency <= 200
