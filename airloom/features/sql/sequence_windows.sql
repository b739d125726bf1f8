SELECT label.city, label.hour_start - INTERVAL 1 HOUR AS end_hour,
    list(step.aqi ORDER BY step.hour_start) AS aqi_seq,
    list(step.wind ORDER BY step.hour_start) AS wind_seq,
    any_value(label.aqi) AS label_aqi
FROM _hourly_index label
JOIN _hourly_index step ON step.city = label.city
    AND step.hour_start >= label.hour_start - INTERVAL 24 HOUR
    AND step.hour_start < label.hour_start
GROUP BY label.city, label.hour_start
HAVING count(*) = 24
