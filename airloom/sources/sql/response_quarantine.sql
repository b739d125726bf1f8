SELECT run_id, source, city, http_status, reason,
    CASE WHEN reason = 'refused' AND json_type(doc, '$.data') = 'VARCHAR'
        THEN doc ->> '$.data' END AS message
FROM _answers
WHERE reason IS NOT NULL
UNION ALL
SELECT run_id, if(source = 'air', 'weather', 'air'), city, NULL, 'missing', NULL
FROM _answers
QUALIFY count(*) OVER (PARTITION BY run_id) = 1
