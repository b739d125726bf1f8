WITH sides AS (
    SELECT collector_id, city, "timestamp",
        count(*) FILTER (folder = 'features') AS n_features,
        count(*) FILTER (folder = 'backup') AS n_backup,
        last(aqi ORDER BY file_id, line_no) FILTER (folder = 'features') AS features_aqi,
        last(aqi ORDER BY file_id, line_no) FILTER (folder = 'backup') AS backup_aqi
    FROM _csv_rows
    GROUP BY ALL
)
SELECT *, CASE
    WHEN n_backup = 0 THEN 'not_backed_up'
    WHEN n_features = 0 THEN 'only_in_backup'
    WHEN features_aqi IS DISTINCT FROM backup_aqi THEN 'value_differs'
    WHEN n_features <> n_backup THEN 'count_differs'
END AS finding
FROM sides
WHERE finding IS NOT NULL
