-- Every field of a good line under its column's name, with its value if it is a finite number.
SELECT *, CASE
    WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST(field AS DOUBLE))
    THEN TRY_CAST(field AS DOUBLE)
END AS number
FROM (
    SELECT file_id, line_no, collector_id, folder, "timestamp", city, len(header)::INT AS width,
        unnest(header) AS name, unnest(fields) AS field
    FROM _csv_lines
    WHERE verdict = 'good'
)
