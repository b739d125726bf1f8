WITH dated AS (
    SELECT city, (ts AT TIME ZONE coalesce(tz, 'UTC'))::DATE AS local_date, aqi,
        lower(dominant_poll) AS pollutant
    FROM _indexed_readings LEFT JOIN cities USING (city)
), days AS (
    SELECT city, local_date, count(*) AS n_readings, avg(aqi) AS mean_aqi,
        min(aqi) AS min_aqi, max(aqi) AS max_aqi
    FROM dated
    GROUP BY ALL
), commonest AS (
    SELECT DISTINCT ON (city, local_date) city, local_date, pollutant
    FROM dated
    WHERE pollutant <> ''
    GROUP BY city, local_date, pollutant
    ORDER BY count(*) DESC, pollutant
)
SELECT days.*, pollutant AS main_pollutant,
    avg(mean_aqi) OVER (calendar RANGE INTERVAL 6 DAY PRECEDING) AS mean_aqi_7d,
    CASE WHEN lag(local_date) OVER calendar = local_date - 1
        THEN mean_aqi - lag(mean_aqi) OVER calendar END AS day_change
FROM days LEFT JOIN commonest USING (city, local_date)
WINDOW calendar AS (PARTITION BY city ORDER BY local_date)
