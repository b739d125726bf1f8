-- The usable air answers, flattened. A JSON string keeps its quotes as text, so it is no number.
WITH usable AS (
    SELECT *, [
        coalesce([
            CASE WHEN json_type(e) = 'OBJECT' THEN {
                'avg': TRY_CAST((e -> 'avg')::TEXT AS DOUBLE),
                'day': e ->> 'day',
                'max': TRY_CAST((e -> 'max')::TEXT AS DOUBLE),
                'min': TRY_CAST((e -> 'min')::TEXT AS DOUBLE)
            } END
            FOR e IN json_extract(doc -> '$.data.forecast.daily' -> pollutant, '$[*]')
        ], [])
        FOR pollutant IN ['pm25', 'o3', 'uvi']
    ] AS forecasts
    FROM _answers
    WHERE source = 'air' AND reason IS NULL
)
SELECT
    run_id, city, fetched_at, json_type(doc, '$.data.city.name') IS NULL AS nameless,
    CASE
        WHEN nameless THEN city
        WHEN json_type(doc, '$.data.city.name') = 'VARCHAR' THEN doc ->> '$.data.city.name'
    END AS station,
    TRY_CAST((doc -> '$.data.aqi')::TEXT AS DOUBLE) AS aqi,
    CASE WHEN json_type(doc, '$.data.dominentpol') = 'VARCHAR'
        THEN doc ->> '$.data.dominentpol' END AS dominant_pollutant,
    TRY_CAST((doc -> '$.data.iaqi.pm25.v')::TEXT AS DOUBLE) AS pm25_iaqi,
    TRY_CAST((doc -> '$.data.iaqi.pm10.v')::TEXT AS DOUBLE) AS pm10_iaqi,
    TRY_CAST((doc -> '$.data.iaqi.no2.v')::TEXT AS DOUBLE) AS no2_iaqi,
    TRY_CAST((doc -> '$.data.iaqi.o3.v')::TEXT AS DOUBLE) AS o3_iaqi,
    TRY_CAST((doc -> '$.data.iaqi.co.v')::TEXT AS DOUBLE) AS co_iaqi,
    TRY_CAST((doc -> '$.data.iaqi.so2.v')::TEXT AS DOUBLE) AS so2_iaqi,
    TRY_CAST((doc -> '$.data.iaqi.t.v')::TEXT AS DOUBLE) AS temperature_c,
    TRY_CAST((doc -> '$.data.iaqi.h.v')::TEXT AS DOUBLE) AS humidity_pct,
    TRY_CAST((doc -> '$.data.iaqi.p.v')::TEXT AS DOUBLE) AS pressure_hpa,
    TRY_CAST((doc -> '$.data.iaqi.w.v')::TEXT AS DOUBLE) AS wind_speed,
    forecasts[1] AS forecast_pm25, forecasts[2] AS forecast_o3, forecasts[3] AS forecast_uvi
FROM usable
