-- uses: wiki_film_filter, wiki_first_per_film, catalog_clean, movies_reconciled, counted_votes
SELECT 'wiki_read' AS stage, count(*) AS row_count FROM wiki_records
UNION ALL SELECT 'wiki_films', count(*) FROM wiki_film_filter WHERE verdict = 'film'
UNION ALL SELECT 'wiki_unique', count(*) FROM wiki_first_per_film
UNION ALL SELECT 'catalog_read', count(*) FROM film_catalog
UNION ALL SELECT 'catalog_not_adult', count(*) FROM film_catalog WHERE adult = 'False'
UNION ALL SELECT 'catalog_typed', count(*) FROM catalog_clean
UNION ALL SELECT 'matched', count(*) FROM wiki_first_per_film JOIN catalog_clean USING (imdb_id)
UNION ALL SELECT 'published', count(*) FROM movies_reconciled
UNION ALL SELECT 'votes_read', count(*) FROM ratings
UNION ALL SELECT 'votes_counted', count(*) FROM counted_votes WHERE NOT in_feed
UNION ALL SELECT 'votes_attached', count(*)
    FROM counted_votes SEMI JOIN movies_reconciled ON movie_id = kaggle_id WHERE NOT in_feed
