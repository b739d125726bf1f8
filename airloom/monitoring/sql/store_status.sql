WITH readable AS (
    SELECT file_id, count(*) FILTER (line_no > 1 AND line <> '') AS n_rows
    FROM _csv_lines
    WHERE folder = 'backup'
    GROUP BY file_id
    HAVING bool_and(len(fields) <= len(header))
)
SELECT collector_id, count(*) FILTER (folder = 'backup') AS backup_files,
    coalesce(sum(n_rows), 0)::BIGINT AS total_rows,
    coalesce(max(file_name) FILTER (folder = 'backup'), 'none') AS last_backup,
    68 AS feature_count
FROM feature_files LEFT JOIN readable USING (file_id)
GROUP BY collector_id
