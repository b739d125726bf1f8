-- The snapshot with the greatest id for each city and instant.
SELECT * FROM snapshots
QUALIFY row_number() OVER (PARTITION BY city, fetched_at_utc ORDER BY snapshot_id DESC) = 1
