-- uses: ratings_latest_votes, movies_unique, film_attributes
WITH judged AS (
    SELECT *, avg(rating) OVER (
        PARTITION BY movie_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS by_others
    FROM ratings_latest_votes
), favourites AS (
    SELECT user_id, label
    FROM ratings_latest_votes JOIN film_attributes ON kaggle_id = movie_id
    WHERE attribute = 'genres' AND rating >= 4
    GROUP BY user_id, label
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, label) = 1
)
SELECT user_id, count(*) AS films, avg(rating) AS mean_rating,
    DATE '1970-01-01' + (max(rated_epoch) // 86400)::INTEGER AS last_rated_on,
    avg(by_others) AS crowd_rating, count(kaggle_id) AS published_films,
    count(*) FILTER (budget > 0 AND budget <= 5000000) AS low_budget_films, min(label) AS favourite_genre
FROM judged LEFT JOIN movies_unique ON kaggle_id = movie_id LEFT JOIN favourites USING (user_id)
GROUP BY user_id
