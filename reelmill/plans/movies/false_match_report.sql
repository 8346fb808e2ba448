-- uses: wiki_films_clean, catalog_clean
SELECT row_no, record_no, imdb_id, page.title AS wiki_title, entry.title AS catalog_title,
    page.release_date AS wiki_date, entry.release_date AS catalog_date
FROM catalog_clean AS entry JOIN wiki_films_clean AS page USING (imdb_id)
WHERE page.release_date > DATE '1996-01-01' AND entry.release_date < DATE '1965-01-01'
