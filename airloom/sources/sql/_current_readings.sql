-- The version of each reading that was stored last.
SELECT * FROM _readings
QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY stored_at DESC, reading_id DESC) = 1
