-- uses: ratings_latest_votes
WITH fans AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM ratings_latest_votes
    WHERE rating >= 4
),
pairs AS (
    SELECT own.movie_id, other.movie_id AS other_movie_id, count(*) AS shared_fans,
        count(*) / (own.audience + other.audience - count(*)) AS similarity
    FROM fans AS own JOIN fans AS other ON own.user_id = other.user_id AND own.movie_id <> other.movie_id
    GROUP BY own.movie_id, other.movie_id, own.audience, other.audience
    HAVING count(*) >= 3
)
SELECT movie_id, other_movie_id,
    (row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id))::INTEGER AS place,
    shared_fans, similarity
FROM pairs
QUALIFY place <= 10
