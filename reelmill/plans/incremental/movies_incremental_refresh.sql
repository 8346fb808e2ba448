-- uses: updated_films, histogram_incremental_merge
SELECT film.*,
    coalesce(rating_0_5, 0) AS rating_0_5,
    coalesce(rating_1_0, 0) AS rating_1_0,
    coalesce(rating_1_5, 0) AS rating_1_5,
    coalesce(rating_2_0, 0) AS rating_2_0,
    coalesce(rating_2_5, 0) AS rating_2_5,
    coalesce(rating_3_0, 0) AS rating_3_0,
    coalesce(rating_3_5, 0) AS rating_3_5,
    coalesce(rating_4_0, 0) AS rating_4_0,
    coalesce(rating_4_5, 0) AS rating_4_5,
    coalesce(rating_5_0, 0) AS rating_5_0
FROM updated_films AS film LEFT JOIN histogram_incremental_merge ON movie_id = kaggle_id
