-- uses: counted_votes
SELECT movie_id AS kaggle_id, count(*) AS votes, sum(rating) AS stars FROM counted_votes WHERE NOT in_feed GROUP BY ALL
