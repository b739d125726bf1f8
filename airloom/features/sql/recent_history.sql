SELECT reading_id, city,
    (row_number() OVER (PARTITION BY city ORDER BY ts DESC, reading_id DESC))::INT AS recency,
    ts, aqi
FROM _readings
QUALIFY recency <= 48
