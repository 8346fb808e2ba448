-- uses: valid_feed
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY reached_at))::INTEGER AS milestone, reached_at
FROM (SELECT movie_id, min(rated_at) AS reached_at FROM valid_feed GROUP BY movie_id, user_id)
QUALIFY milestone IN (10, 100, 1000)
