WITH records AS (
    SELECT doc, unnest(['aqicn', 'openmeteo']) AS record
    FROM _snapshot_documents
    WHERE status = 'ok'
), members AS (
    SELECT record, key_name, json_type(doc -> record -> key_name) AS kind,
        TRY_CAST((doc -> record -> key_name)::TEXT AS DOUBLE) AS number
    FROM (SELECT *, unnest(json_keys(doc -> record)) AS key_name FROM records)
)
SELECT
    record, key_name,
    (SELECT count(*) FROM _snapshot_documents WHERE status = 'ok') - count(*) AS n_absent,
    count(*) FILTER (kind = 'NULL') AS n_null,
    count(*) FILTER (number = 0) AS n_zero,
    count(*) FILTER (number <> 0) AS n_number,
    count(*) FILTER (kind = 'VARCHAR') AS n_text,
    count(*) FILTER (kind IN ('ARRAY', 'OBJECT', 'BOOLEAN')) AS n_other
FROM members
GROUP BY record, key_name
