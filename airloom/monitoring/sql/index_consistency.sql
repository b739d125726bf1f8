WITH compared AS (
    SELECT city, aqi,
        greatest(pm25_iaqi, pm10_iaqi, no2_iaqi, o3_iaqi, co_iaqi, so2_iaqi) AS worst,
        CASE lower(dominant_poll)
            WHEN 'pm25' THEN pm25_iaqi WHEN 'pm10' THEN pm10_iaqi WHEN 'no2' THEN no2_iaqi
            WHEN 'o3' THEN o3_iaqi WHEN 'co' THEN co_iaqi WHEN 'so2' THEN so2_iaqi
        END AS named
    FROM _indexed_readings
)
SELECT city, count(*) AS n_checked,
    count(*) FILTER (aqi < worst - 1) AS n_understated,
    count(*) FILTER (aqi > worst + 1) AS n_unexplained,
    count(*) FILTER (named < worst - 1) AS n_misattributed
FROM compared
WHERE worst IS NOT NULL
GROUP BY city
