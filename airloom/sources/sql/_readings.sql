-- Every reading, with NaN as null.
SELECT reading_id, city, ts, stored_at, weathercode, dominant_poll, list_filter(
    [COLUMNS(* EXCLUDE (reading_id, city, ts, stored_at, weathercode, dominant_poll))],
    lambda v: NOT isnan(v)
)[1]
FROM readings
