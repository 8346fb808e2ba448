-- uses: movies_unique, film_credits, valid_history, low_budget_hits
WITH roles AS (
    SELECT DISTINCT kaggle_id, person, release_date FROM film_credits JOIN movies_unique USING (kaggle_id)
), records AS (
    SELECT role.kaggle_id, count(earlier.kaggle_id) = 0 AS is_new, count(rating) AS votes, sum(rating) AS stars
    FROM roles AS role
    LEFT JOIN roles AS earlier ON earlier.person = role.person AND earlier.release_date < role.release_date
    LEFT JOIN valid_history ON movie_id = earlier.kaggle_id AND rated_at::DATE < role.release_date
    GROUP BY role.kaggle_id, role.person
)
SELECT kaggle_id, release_date, CASE WHEN budget > 0 THEN budget END AS budget,
    count(is_new) AS people, count(*) FILTER (is_new) AS newcomers, coalesce(sum(votes), 0)::BIGINT AS prior_votes,
    sum(stars) / sum(votes) AS prior_mean_rating, coalesce(max(votes), 0) AS top_person_votes,
    (
        SELECT count(*) FROM movies_unique AS rival
        WHERE rival.kaggle_id <> film.kaggle_id AND abs(rival.release_date - film.release_date) <= 7
    ) AS rival_releases,
    kaggle_id IN (SELECT kaggle_id FROM low_budget_hits) AS is_hit
FROM movies_unique AS film LEFT JOIN records USING (kaggle_id)
WHERE release_date IS NOT NULL
GROUP BY kaggle_id, release_date, film.budget
