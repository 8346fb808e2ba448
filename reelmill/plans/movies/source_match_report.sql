-- uses: wiki_first_per_film, catalog_clean
SELECT imdb_id, record_no, count(row_no) AS catalog_rows,
    CASE WHEN record_no IS NULL THEN 'catalog_only' WHEN count(row_no) = 0 THEN 'wiki_only' ELSE 'both' END AS status
FROM wiki_first_per_film FULL JOIN catalog_clean USING (imdb_id)
WHERE imdb_id IS NOT NULL
GROUP BY imdb_id, record_no
