SELECT DISTINCT ON (city, ts) city, ts, reading_id, stored_at, aqi
FROM _readings
ORDER BY stored_at, reading_id
