WITH restored AS (
    SELECT city, "timestamp", aqi, pm25_iaqi, temp_c
    FROM _csv_rows
    WHERE folder = 'backup'
    QUALIFY row_number() OVER (
        PARTITION BY city, "timestamp" ORDER BY file_id DESC, line_no DESC
    ) = 1
), with_history AS (
    SELECT *, list(aqi) FILTER (aqi IS NOT NULL) OVER (
        PARTITION BY city ORDER BY "timestamp" ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING
    ) AS h
    FROM restored
)
SELECT * EXCLUDE (h), h[-1] AS aqi_lag_1h, h[-6] AS aqi_lag_6h, h[-24] AS aqi_lag_24h
FROM with_history
