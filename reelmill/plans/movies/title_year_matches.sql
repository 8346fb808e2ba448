-- uses: wiki_films_clean, catalog_clean
WITH candidates AS (
    SELECT record_no, row_no, year(release_date) AS release_year,
        trim(title, ' ').regexp_replace('\((\d{4} )?film\)$', '').lower().regexp_replace('[^\p{L}\p{Nd}]', '', 'g')
            AS title_key
    FROM (
        SELECT record_no, title, release_date FROM wiki_films_clean ANTI JOIN catalog_clean USING (imdb_id)
        UNION ALL BY NAME
        SELECT row_no, title, release_date FROM catalog_clean ANTI JOIN wiki_films_clean USING (imdb_id)
    )
)
SELECT page.record_no, entry.row_no, title_key, (page.release_year - entry.release_year)::INTEGER AS year_gap
FROM candidates AS page JOIN candidates AS entry USING (title_key)
WHERE page.record_no IS NOT NULL AND entry.row_no IS NOT NULL AND title_key <> '' AND abs(year_gap) <= 1
