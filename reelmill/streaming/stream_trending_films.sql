-- uses: valid_feed
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY votes DESC, movie_id))::INTEGER AS place,
    movie_id, votes
FROM (
    SELECT received_at::DATE - days_before::INTEGER AS window_start, movie_id, count(*) AS votes
    FROM valid_feed, range(7) AS week (days_before)
    GROUP BY ALL
)
QUALIFY place <= 10
