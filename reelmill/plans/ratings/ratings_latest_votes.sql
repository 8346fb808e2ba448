-- uses: valid_history
SELECT user_id, movie_id, rating, rated_epoch, count(*) OVER (PARTITION BY user_id, movie_id) AS votes_cast
FROM valid_history
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, rating DESC) = 1
