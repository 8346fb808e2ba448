-- uses: wiki_first_per_film, wiki_records_normalize, wiki_alt_titles
WITH filled AS (
    SELECT field_name, count(copies) FILTER (kind <> 'null') AS records
    FROM wiki_records_normalize LEFT JOIN wiki_first_per_film USING (record_no)
    WHERE field_name NOT IN ('imdb_id', 'alt_titles')
    GROUP BY field_name
    UNION ALL
    SELECT 'imdb_id', count(imdb_id) FROM wiki_first_per_film
    UNION ALL
    SELECT 'alt_titles', count(*) FROM wiki_first_per_film SEMI JOIN wiki_alt_titles USING (record_no)
)
SELECT field_name, row_count, row_count - records AS "nulls", 10 * (row_count - records) < 9 * row_count AS kept
FROM filled, (SELECT count(*) AS row_count FROM wiki_first_per_film)
