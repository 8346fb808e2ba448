-- uses: movies_unique, film_attributes, vote_totals
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY score DESC, kaggle_id))::INTEGER AS place,
    kaggle_id, title, votes, score
FROM (
    SELECT label AS genre, kaggle_id, title, votes,
        (stars + 25 * (SELECT sum(stars) / sum(votes) FROM vote_totals)) / (votes + 25) AS score
    FROM movies_unique JOIN film_attributes USING (kaggle_id) JOIN vote_totals USING (kaggle_id)
    WHERE attribute = 'genres'
)
QUALIFY place <= 10
