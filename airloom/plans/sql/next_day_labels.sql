WITH days AS (
    SELECT city, ts::DATE AS dt, floor(avg(aqi) * 1e2 + 0.500001) / 1e2 AS next_day_aqi
    FROM _indexed_readings
    GROUP BY ALL
), labelled AS (
    SELECT r.city, ts, next_day_aqi, floor((next_day_aqi - aqi) * 1e2 + 0.500001) / 1e2 AS rise
    FROM _current_readings r LEFT JOIN days d ON d.city = r.city AND dt = ts::DATE + 1
)
SELECT city, ts, next_day_aqi, category AS next_day_category,
    if(abs(rise) <= 5, 0, sign(rise))::INT AS trend_direction
FROM labelled LEFT JOIN _categories ON trunc(next_day_aqi) BETWEEN low AND high
