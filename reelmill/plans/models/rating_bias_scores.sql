-- Even steps hold the users' offsets and odd steps the films'.
-- uses: ratings_latest_votes
WITH RECURSIVE votes AS (SELECT *, avg(rating) OVER () AS overall FROM ratings_latest_votes),
sides AS (
    SELECT 0 AS parity, user_id AS source, movie_id AS target, rating - overall AS surplus, 25 AS damping FROM votes
    UNION ALL
    SELECT 1, movie_id, user_id, rating - overall, 10 FROM votes
),
offsets AS (
    SELECT DISTINCT 0 AS step, user_id AS id, 0.0::DOUBLE AS shift FROM votes
    UNION ALL
    SELECT step + 1, target, sum(surplus - shift) / (count(*) + damping)
    FROM offsets JOIN sides ON source = id AND parity = step % 2
    WHERE step < 19
    GROUP BY step, target, damping
)
SELECT movie_id, count(*) AS votes, avg(rating) AS mean_rating, any_value(overall + shift) AS adjusted_rating
FROM votes JOIN offsets ON id = movie_id AND step = 19
GROUP BY movie_id
