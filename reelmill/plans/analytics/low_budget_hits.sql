-- uses: movies_unique
SELECT kaggle_id, title, year(release_date)::INTEGER AS release_year, budget, popularity,
    rank() OVER (PARTITION BY release_year ORDER BY popularity DESC) AS year_rank,
    count(*) OVER (PARTITION BY release_year) AS year_films,
    CASE WHEN revenue > 0 THEN revenue / budget END AS return_multiple
FROM movies_unique
WHERE release_date IS NOT NULL AND popularity IS NOT NULL
QUALIFY budget > 0 AND budget <= 5000000 AND 4 * (year_rank - 1) < year_films
