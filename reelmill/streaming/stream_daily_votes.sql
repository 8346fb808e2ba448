-- uses: valid_feed
SELECT movie_id, rated_at::DATE AS vote_day, count(*) AS votes, avg(rating) AS mean_rating
FROM valid_feed
WHERE date_trunc('second', received_at) <= rated_at + INTERVAL 7 DAYS
GROUP BY ALL
