WITH newest_files AS (
    SELECT DISTINCT ON (collector_id) file_id, file_name
    FROM feature_files
    WHERE folder = 'features'
    ORDER BY file_name DESC, file_id DESC
)
SELECT DISTINCT ON (collector_id)
    collector_id, file_name, "timestamp", city, aqi, pm25_iaqi, temp_c, width AS feature_count
FROM newest_files JOIN _csv_rows USING (file_id)
ORDER BY line_no DESC
