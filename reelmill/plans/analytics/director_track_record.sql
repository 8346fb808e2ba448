-- uses: movies_unique, film_credits
WITH directed AS (
    SELECT * FROM film_credits JOIN movies_unique USING (kaggle_id)
    WHERE credit = 'director' AND release_date IS NOT NULL
)
SELECT film.kaggle_id, film.person,
    count(earlier.kaggle_id) AS prior_films,
    avg(earlier.popularity) AS prior_mean_popularity,
    max(earlier.revenue) FILTER (earlier.revenue > 0) AS prior_best_revenue,
    min(film.release_date - earlier.release_date)::INTEGER AS days_since_previous
FROM directed AS film
LEFT JOIN directed AS earlier ON earlier.person = film.person AND earlier.release_date < film.release_date
GROUP BY ALL
