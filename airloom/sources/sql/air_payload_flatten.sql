SELECT * EXCLUDE (city, fetched_at, nameless) FROM _air_records
