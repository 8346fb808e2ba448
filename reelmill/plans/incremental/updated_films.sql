-- The film table rebuilt from the merged sources, without votes.
-- uses: wiki_rescrape_merge, catalog_upsert
SELECT entry.imdb_id, entry.id AS kaggle_id, entry.title, original_title, tagline, belongs_to_collection,
    page.url AS wikipedia_url, imdb_link,
    if(entry.runtime = 0, page.running_time, entry.runtime) AS runtime,
    if(entry.budget = 0, page.budget, entry.budget) AS budget,
    if(entry.revenue = 0, page.box_office, entry.revenue) AS revenue,
    entry.release_date, popularity, vote_average, vote_count, genres, original_language, overview, spoken_languages,
    country, entry.production_companies, production_countries, distributor, producers, director, starring,
    cinematography, editors, writers, composers, based_on
FROM catalog_upsert AS entry JOIN wiki_rescrape_merge AS page USING (imdb_id)
WHERE (page.release_date > DATE '1996-01-01' AND entry.release_date < DATE '1965-01-01') IS NOT TRUE
