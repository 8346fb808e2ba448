-- uses: counted_votes
WITH votes AS (SELECT *, count(*) OVER (PARTITION BY movie_id, rating) AS alike FROM counted_votes WHERE NOT in_feed)
SELECT movie_id,
    count(*) AS votes,
    avg(rating) AS mean_rating,
    stddev_pop(rating) AS stddev_rating,
    list(rating ORDER BY rating)[(count(*) + 1) // 2] AS median_rating,
    first(rating ORDER BY alike DESC, rating) AS mode_rating,
    count(*) FILTER (rating >= 4) / count(*) AS liked_share
FROM votes
GROUP BY movie_id
