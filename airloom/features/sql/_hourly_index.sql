-- Each city's mean index and wind per clock hour.
SELECT city, date_trunc('hour', ts) AS hour_start, count(*) AS n_readings,
    avg(aqi) AS aqi, avg(windspeed_kmh) AS wind
FROM _indexed_readings
GROUP BY ALL
