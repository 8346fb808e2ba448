-- uses: movies_reconciled, wiki_films_clean, catalog_clean
SELECT *,
    CASE WHEN coalesce(final_value, 0) = 0 THEN 'unknown' WHEN catalog_value = 0 THEN 'wiki' ELSE 'catalog' END
        AS origin
FROM (
    SELECT row_no,
        unnest(['runtime', 'budget', 'revenue']) AS metric,
        kaggle_id,
        unnest([entry.runtime, entry.budget, entry.revenue]) AS catalog_value,
        unnest([page.running_time, page.budget, page.box_office]) AS wiki_value,
        unnest([film.runtime, film.budget, film.revenue]) AS final_value
    FROM movies_reconciled AS film
    JOIN catalog_clean AS entry USING (row_no)
    JOIN wiki_films_clean AS page ON page.imdb_id = film.imdb_id
)
