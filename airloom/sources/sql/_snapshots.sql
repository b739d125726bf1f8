-- The snapshots without their copies.
SELECT DISTINCT ON (snapshot_id) * FROM snapshots
