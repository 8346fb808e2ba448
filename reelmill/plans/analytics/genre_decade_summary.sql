-- uses: movies_unique, film_attributes, vote_totals
SELECT label AS genre, (year(release_date) // 10 * 10)::INTEGER AS decade,
    count(*) AS films,
    count(*) FILTER (budget > 0 AND budget <= 5000000) AS low_budget_films,
    avg(budget) FILTER (budget > 0) AS mean_budget,
    avg(revenue) FILTER (revenue > 0) AS mean_revenue,
    coalesce(sum(votes), 0)::BIGINT AS votes,
    sum(stars) / sum(votes) AS mean_rating
FROM movies_unique JOIN film_attributes USING (kaggle_id) LEFT JOIN vote_totals USING (kaggle_id)
WHERE attribute = 'genres' AND release_date IS NOT NULL
GROUP BY genre, decade
