SELECT * EXCLUDE (city, fetched_at) FROM _weather_records
