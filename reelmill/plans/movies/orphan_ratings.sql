-- uses: wiki_first_per_film, catalog_clean, movies_reconciled
SELECT movie_id, count(*) AS votes,
    CASE
        WHEN movie_id IN (SELECT id FROM catalog_clean JOIN wiki_first_per_film USING (imdb_id)) THEN 'date_conflict'
        WHEN movie_id IN (SELECT id FROM catalog_clean) THEN 'no_wiki_match'
        ELSE 'not_in_catalog'
    END AS reason
FROM ratings ANTI JOIN movies_reconciled ON movie_id = kaggle_id
WHERE movie_id IS NOT NULL
GROUP BY movie_id
