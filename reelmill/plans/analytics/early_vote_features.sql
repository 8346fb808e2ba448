-- uses: movies_unique, valid_history
SELECT kaggle_id, release_date,
    count(*) FILTER (age < 0) AS votes_before,
    count(*) FILTER (age >= 0 AND age < 30) AS votes_30,
    count(*) FILTER (age >= 0 AND age < 365) AS votes_365,
    count(age) AS votes_total,
    avg(rating) FILTER (age >= 0 AND age < 365) AS mean_rating_365
FROM (
    SELECT kaggle_id, release_date, rating, rated_at::DATE - release_date AS age
    FROM movies_unique LEFT JOIN valid_history ON movie_id = kaggle_id
    WHERE release_date IS NOT NULL
)
GROUP BY ALL
