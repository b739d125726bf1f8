SELECT * EXCLUDE (collector_id, folder, width) FROM _csv_rows WHERE folder = 'features'
