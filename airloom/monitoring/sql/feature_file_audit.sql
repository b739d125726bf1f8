SELECT
    file_id, coalesce(max(len(header)), 0)::INT AS n_columns,
    count(*) FILTER (verdict = 'blank') AS n_blank,
    count(*) FILTER (verdict = 'repeated_header') AS n_headers,
    count(*) FILTER (verdict = 'wide') AS n_wide,
    count(*) FILTER (verdict = 'narrow') AS n_narrow,
    count(*) FILTER (verdict = 'bad_key') AS n_bad_key,
    count(*) FILTER (verdict = 'good') AS n_good
FROM feature_files LEFT JOIN _csv_lines USING (file_id)
GROUP BY file_id
