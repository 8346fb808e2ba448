-- uses: movies_with_ratings
SELECT 'movies' AS table_name, column_name, (SELECT count(*) FROM movies_with_ratings) AS row_count, non_null
FROM (SELECT count(COLUMNS(*)) FROM movies_with_ratings) UNPIVOT (non_null FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'ratings', column_name, (SELECT count(*) FROM ratings), non_null
FROM (
    SELECT count(user_id) AS userId, count(movie_id) AS movieId, count(rating) AS rating,
        count(rated_epoch) AS "timestamp"
    FROM ratings
) UNPIVOT (non_null FOR column_name IN (COLUMNS(*)))
