-- uses: counted_votes, ratings_latest_votes
WITH winners AS (
    SELECT user_id, movie_id, rating, rated_epoch
    FROM counted_votes
    WHERE rated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, rating DESC) = 1
)
SELECT winners.*,
    CASE
        WHEN started.rating IS NULL THEN 'inserted'
        WHEN started.rating = winners.rating AND started.rated_epoch = winners.rated_epoch THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM winners LEFT JOIN ratings_latest_votes AS started USING (user_id, movie_id)
