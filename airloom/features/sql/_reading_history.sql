-- Every reading with the index values of the 48 rows before it, oldest first.
SELECT *, list(aqi) FILTER (aqi IS NOT NULL) OVER (
    PARTITION BY city ORDER BY ts, reading_id ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING
) AS h
FROM _readings
