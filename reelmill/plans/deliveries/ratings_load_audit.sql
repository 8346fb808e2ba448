-- uses: checked_rating_lines
SELECT file_name, row_number() OVER in_order AS batch_no, rows_loaded, rows_rejected,
    (sum(rows_loaded) OVER in_order - rows_loaded)::BIGINT AS row_from,
    (sum(rows_loaded) OVER in_order)::BIGINT AS row_to
FROM (
    SELECT file_name,
        count(*) FILTER (outcome = 'loaded') AS rows_loaded,
        count(*) FILTER (outcome NOT IN ('loaded', 'skipped')) AS rows_rejected
    FROM checked_rating_lines
    GROUP BY file_name
)
WINDOW in_order AS (ORDER BY file_name)
