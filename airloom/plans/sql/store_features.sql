WITH versions AS (
    SELECT city, "timestamp", aqi, pm25_iaqi, temp_c, uv_index, dominant_poll, file_id, line_no
    FROM _csv_rows
    WHERE folder = 'features'
    UNION ALL
    SELECT city, ts, aqi, pm25_iaqi, temp_c, uv_index, dominant_poll, NULL, NULL
    FROM _current_readings
)
SELECT * EXCLUDE (file_id, line_no), CASE
    WHEN file_id IS NULL THEN 'kept'
    WHEN bool_or(file_id IS NULL) OVER same_key THEN 'updated'
    ELSE 'inserted'
END AS action
FROM versions
WINDOW same_key AS (PARTITION BY city, "timestamp")
QUALIFY row_number() OVER (same_key ORDER BY file_id DESC NULLS LAST, line_no DESC) = 1
