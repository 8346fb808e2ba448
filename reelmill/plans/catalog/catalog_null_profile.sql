WITH names AS (
    SELECT unnest([
        'adult', 'belongs_to_collection', 'budget', 'genres', 'id', 'imdb_id', 'original_language',
        'original_title', 'overview', 'popularity', 'production_companies', 'production_countries',
        'release_date', 'revenue', 'runtime', 'spoken_languages', 'tagline', 'title', 'video', 'vote_average',
        'vote_count'
    ]) AS column_name
),
cells AS (FROM film_catalog UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no)))))
SELECT column_name,
    count(row_no) AS row_count,
    count(row_no) - count(nullif(text, '')) AS "nulls",
    count(*) FILTER (text IN ('0', '0.0')) AS zeros,
    count(DISTINCT nullif(text, '')) AS distinct_values,
    coalesce(max(length(text)), 0)::INTEGER AS max_length
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
