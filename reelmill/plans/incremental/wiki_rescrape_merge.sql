-- uses: typed_pages
SELECT * EXCLUDE (record_no, file_name, delivered_on, element_no), delivered_on
FROM typed_pages
WHERE imdb_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY imdb_id ORDER BY delivered_on DESC NULLS LAST, file_name, element_no, record_no
) = 1
