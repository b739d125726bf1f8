-- Every snapshot file with its parsed document, its key and its status.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS doc FROM snapshot_files
), keyed AS (
    SELECT
        *,
        CASE WHEN json_type(doc, '$.city') = 'VARCHAR' THEN doc ->> '$.city' END AS city,
        CASE WHEN regexp_full_match(
            doc ->> '$.fetched_at_utc',
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
        ) THEN TRY_CAST(doc ->> '$.fetched_at_utc' AS TIMESTAMPTZ) END AS fetched_at_utc
    FROM parsed
)
SELECT *, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
    WHEN city IS NOT NULL AND fetched_at_utc IS NOT NULL
        AND json_type(doc, '$.aqicn') = 'OBJECT' AND json_type(doc, '$.openmeteo') = 'OBJECT'
        THEN 'ok'
    ELSE 'incomplete'
END AS status
FROM keyed
