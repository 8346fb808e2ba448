-- uses: film_credits
WITH RECURSIVE links AS (SELECT DISTINCT 'film ' || kaggle_id AS one, 'name ' || person AS other FROM film_credits),
steps AS (
    SELECT *, count(*) OVER (PARTITION BY one) AS degree
    FROM (SELECT one, other FROM links UNION ALL SELECT other, one FROM links)
),
scores AS (
    SELECT DISTINCT 0 AS step, one AS node, degree, 1.0::DOUBLE AS score FROM steps
    UNION ALL
    SELECT step + 1, other, count(*), 0.15 + 0.85 * sum(score / steps.degree)
    FROM scores JOIN steps ON one = node
    WHERE step < 20
    GROUP BY step, other
)
SELECT node[6:] AS person, degree AS films, score FROM scores WHERE step = 20 AND starts_with(node, 'name ')
