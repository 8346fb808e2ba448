-- Every line of the daily ratings files with its unquoted fields and what becomes of it.
WITH lines AS (SELECT *, regexp_replace(coalesce(line_text, ''), '\r$', '') AS line FROM rating_lines),
accepted AS (
    SELECT file_name FROM lines WHERE line_no = 1 AND regexp_full_match(line, '\x{feff}?userId,movieId,rating,timestamp')
),
split AS (
    SELECT *,
        [regexp_replace(field, '(?s)^"(.*)"$', '\1') FOR field IN string_split(line, ',')] AS fields,
        [f IN ('', 'NA') OR (regexp_full_match(f, '[+-]?\d+') AND try_cast(f AS BIGINT) IS NOT NULL) FOR f IN fields]
            AS is_whole,
        regexp_full_match(fields[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(fields[3] AS DOUBLE)) IS TRUE AS is_decimal
    FROM lines
)
SELECT file_name, line_no, line_text, fields,
    CASE
        WHEN line = '' THEN 'skipped'
        WHEN file_name NOT IN (FROM accepted) THEN 'bad_header'
        WHEN line_no = 1 THEN 'skipped'
        WHEN len(fields) <> 4 THEN 'field_count'
        WHEN NOT is_whole[1] THEN 'bad_user_id'
        WHEN NOT is_whole[2] THEN 'bad_movie_id'
        WHEN NOT (fields[3] IN ('', 'NA') OR is_decimal) THEN 'bad_rating'
        WHEN NOT is_whole[4] THEN 'bad_timestamp'
        ELSE 'loaded'
    END AS outcome
FROM split
