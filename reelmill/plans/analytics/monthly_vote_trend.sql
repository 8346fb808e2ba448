-- uses: valid_history
WITH months AS (
    SELECT movie_id, date_trunc('month', rated_at)::DATE AS month_start, count(*) AS votes, avg(rating) AS mean_rating
    FROM valid_history
    GROUP BY ALL
)
SELECT months.*, coalesce(previous.votes, 0) AS previous_votes,
    (sum(months.votes) OVER (PARTITION BY months.movie_id ORDER BY months.month_start))::BIGINT AS total_votes
FROM months LEFT JOIN months AS previous
    ON previous.movie_id = months.movie_id AND previous.month_start + INTERVAL 1 MONTH = months.month_start
