-- Every line of every CSV file, with its fields, its key and how it fits the header.
WITH files AS (
    SELECT *, regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') AS lines
    FROM feature_files
    WHERE content <> ''
), numbered AS (
    SELECT * EXCLUDE (content, lines), unnest(lines) AS line,
        generate_subscripts(lines, 1)::INT AS line_no
    FROM files
), split AS (
    SELECT *, [
        CASE WHEN f LIKE '"%' THEN replace(regexp_replace(f[2:], '"$', ''), '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || line, ',((?:"[^"]*"?|[^",])*)', 1)
    ] AS fields
    FROM numbered
), keyed AS (
    SELECT
        l.*, h.line AS first_line, h.fields AS header,
        nullif(l.fields[list_position(h.fields, 'city')], '') AS city,
        TRY_CAST(regexp_extract(
            l.fields[list_position(h.fields, 'timestamp')],
            '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$'
        ) AS TIMESTAMPTZ) AS "timestamp"
    FROM split l JOIN split h ON h.file_id = l.file_id AND h.line_no = 1
)
SELECT *, CASE
    WHEN line_no = 1 THEN 'header'
    WHEN line = '' THEN 'blank'
    WHEN line = first_line THEN 'repeated_header'
    WHEN len(fields) > len(header) THEN 'wide'
    WHEN len(fields) < len(header) THEN 'narrow'
    WHEN city IS NULL OR "timestamp" IS NULL THEN 'bad_key'
    ELSE 'good'
END AS verdict
FROM keyed
