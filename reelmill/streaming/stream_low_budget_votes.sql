-- uses: valid_feed, movies_unique
SELECT kaggle_id, title, budget, count(*) AS votes, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM movies_unique JOIN valid_feed ON movie_id = kaggle_id
WHERE budget > 0 AND budget <= 5000000
GROUP BY ALL
