SELECT run_id, w.city, w.fetched_at AS fetched_at_utc, latitude, longitude,
    if(nameless, w.city, station) AS station, aqi,
    len(forecast_pm25)::INT AS forecast_days, current_temp_c, hourly_temp_c, hourly_temps
FROM _air_records
JOIN _weather_records w USING (run_id)
LEFT JOIN cities ON cities.city = w.city
