-- uses: catalog_clean
WITH versions AS (
    SELECT * EXCLUDE (row_no), count(*) AS copies, min(row_no) AS first_row FROM catalog_clean GROUP BY ALL
)
SELECT key_name, key_value, sum(copies)::BIGINT AS entries, count(*) AS versions, min(first_row) AS first_row_no
FROM (
    SELECT 'id' AS key_name, id::VARCHAR AS key_value, copies, first_row FROM versions
    UNION ALL
    SELECT 'imdb_id', imdb_id, copies, first_row FROM versions
)
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
HAVING entries > 1
