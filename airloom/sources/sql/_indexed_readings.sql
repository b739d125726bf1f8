-- The current readings that have an index.
SELECT * FROM _current_readings WHERE aqi IS NOT NULL
