SELECT
    row_number() OVER (ORDER BY user_id NULLS LAST, movie_id NULLS LAST, rated_epoch NULLS LAST, rating NULLS LAST) - 1
        AS row_index,
    *
FROM ratings
