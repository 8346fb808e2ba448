-- uses: movies_reconciled, ratings_with_time
SELECT dataset, coalesce(dated, 0)::INTEGER AS folder_year, count(*) AS row_count
FROM (
    SELECT 'movies' AS dataset, year(release_date) AS dated FROM movies_reconciled
    UNION ALL
    SELECT 'ratings', year(rated_at) FROM ratings_with_time
)
GROUP BY ALL
