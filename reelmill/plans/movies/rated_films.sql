-- The reconciled films with their vote counts.
-- uses: movies_reconciled, counted_votes
WITH histogram AS (
    SELECT movie_id,
        count(*) FILTER (rating = 0.5) AS rating_0_5,
        count(*) FILTER (rating = 1.0) AS rating_1_0,
        count(*) FILTER (rating = 1.5) AS rating_1_5,
        count(*) FILTER (rating = 2.0) AS rating_2_0,
        count(*) FILTER (rating = 2.5) AS rating_2_5,
        count(*) FILTER (rating = 3.0) AS rating_3_0,
        count(*) FILTER (rating = 3.5) AS rating_3_5,
        count(*) FILTER (rating = 4.0) AS rating_4_0,
        count(*) FILTER (rating = 4.5) AS rating_4_5,
        count(*) FILTER (rating = 5.0) AS rating_5_0
    FROM counted_votes
    WHERE NOT in_feed
    GROUP BY movie_id
)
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
FROM movies_reconciled AS film LEFT JOIN histogram ON movie_id = kaggle_id
