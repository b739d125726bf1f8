-- Each answer of either feed once, with its parsed body and the reason why it is unusable.
WITH parsed AS (
    SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body::JSON END AS doc
    FROM (
        SELECT 'air' AS source, * FROM air_responses
        UNION
        SELECT 'weather' AS source, * FROM weather_responses
    )
)
SELECT *, CASE
    WHEN http_status IS NULL THEN 'no_answer'
    WHEN http_status >= 400 THEN 'http_error'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN source = 'air' THEN CASE
        WHEN (doc ->> '$.status') IS DISTINCT FROM 'ok' THEN 'refused'
        WHEN json_type(doc, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'incomplete'
    END
    WHEN json_type(doc, '$.current_weather') IS DISTINCT FROM 'OBJECT' THEN 'incomplete'
    WHEN coalesce(json_array_length(doc, '$.hourly.temperature_2m'), 0) = 0 THEN 'incomplete'
END AS reason
FROM parsed
