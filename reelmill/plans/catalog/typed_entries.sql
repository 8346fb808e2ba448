-- The rows without a fault, typed.
-- uses: raw_entries, entry_faults
SELECT origin, entry_no, changed_at, adult,
    try_cast(id AS BIGINT) AS id,
    nullif(imdb_id, '') AS imdb_id,
    nullif(title, '') AS title,
    nullif(original_title, '') AS original_title,
    nullif(tagline, '') AS tagline,
    nullif(belongs_to_collection, '') AS belongs_to_collection,
    try_cast(budget AS BIGINT) AS budget,
    nullif(try_cast(revenue AS DOUBLE), 'NaN'::DOUBLE) AS revenue,
    nullif(try_cast(runtime AS DOUBLE), 'NaN'::DOUBLE) AS runtime,
    try_cast(release_date AS DATE) AS release_date,
    nullif(try_cast(popularity AS DOUBLE), 'NaN'::DOUBLE) AS popularity,
    nullif(try_cast(vote_average AS DOUBLE), 'NaN'::DOUBLE) AS vote_average,
    try_cast(vote_count AS BIGINT) AS vote_count,
    video IS NOT DISTINCT FROM 'True' AS video,
    nullif(genres, '') AS genres,
    nullif(original_language, '') AS original_language,
    nullif(overview, '') AS overview,
    nullif(spoken_languages, '') AS spoken_languages,
    nullif(production_companies, '') AS production_companies,
    nullif(production_countries, '') AS production_countries
FROM raw_entries ANTI JOIN entry_faults USING (origin, entry_no)
