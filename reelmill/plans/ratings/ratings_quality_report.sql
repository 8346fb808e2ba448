SELECT finding, row_count
FROM (
    SELECT
        count(*) AS all_rows,
        count(*) - count(user_id) AS no_user,
        count(*) - count(movie_id) AS no_movie,
        count(*) - count(rating) AS no_rating,
        count(*) - count(rated_epoch) AS no_time,
        count(*) FILTER (rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS off_scale,
        count(*) FILTER (rated_epoch NOT BETWEEN 0 AND 253402300799) AS bad_time,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS exact_repeats,
        (
            SELECT count(*) - count(DISTINCT (user_id, movie_id))
            FROM ratings
            WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
        ) AS repeat_votes
    FROM ratings
) UNPIVOT (row_count FOR finding IN (COLUMNS(*)))
