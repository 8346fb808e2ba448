WITH first_lines AS (
    SELECT 'catalog' AS origin, file_name, split_part(content, chr(10), 1) AS line, [
        'adult', 'belongs_to_collection', 'budget', 'genres', 'id', 'imdb_id', 'original_language',
        'original_title', 'overview', 'popularity', 'production_companies', 'production_countries',
        'release_date', 'revenue', 'runtime', 'spoken_languages', 'tagline', 'title', 'video', 'vote_average',
        'vote_count'
    ] AS expected
    FROM catalog_files
    UNION ALL
    SELECT 'ratings', file_name, coalesce(max(line_text) FILTER (line_no = 1), ''),
        ['userId', 'movieId', 'rating', 'timestamp']
    FROM rating_lines
    GROUP BY file_name
),
headers AS (
    SELECT *,
        regexp_replace(line, '^\x{feff}|\r$', '', 'g') AS header,
        [regexp_replace(piece, '(?s)^"(.*)"$', '\1') FOR piece IN string_split(header, ',')] AS names,
        [name FOR name IN expected IF NOT list_contains(names, name)] AS missing,
        [name FOR name IN list_distinct(names) IF name <> '' AND NOT list_contains(expected, name)] AS extra
    FROM first_lines
)
SELECT origin, file_name,
    if(origin = 'catalog', missing = [], header = 'userId,movieId,rating,timestamp') AS accepted,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns
FROM headers
UNION ALL
SELECT 'wiki', file_name, CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY' ELSE false END, '', ''
FROM wiki_files
