SELECT
    name AS column_name,
    CASE
        WHEN name = 'timestamp' THEN 'timestamp'
        WHEN name IN ('city', 'dominant_poll', 'aqi_cat_label') THEN 'string'
        WHEN bool_and(regexp_full_match(field, '[+-]?\d+')) FILTER (number IS NOT NULL)
            THEN 'bigint'
        ELSE 'double'
    END AS store_type,
    count(*) AS n_values,
    count(*) FILTER (field = '') AS n_empty,
    if(store_type IN ('bigint', 'double'), n_values - n_empty - count(number), 0) AS n_lost
FROM _csv_cells
WHERE folder = 'features'
GROUP BY name
