-- uses: movies_unique, updated_films
WITH films AS (
    SELECT kaggle_id, CASE WHEN old.kaggle_id IS NOT NULL THEN to_json(old) END AS old_row,
        CASE WHEN new.kaggle_id IS NOT NULL THEN to_json(new) END AS new_row,
        if(new.kaggle_id IS NULL, old.title, new.title) AS title
    FROM movies_unique AS old FULL JOIN updated_films AS new USING (kaggle_id)
),
cells AS (
    SELECT kaggle_id, name, old_row ->> name AS old_text, new_row ->> name AS new_text,
        try_cast(old_text AS DOUBLE) AS old_number, try_cast(new_text AS DOUBLE) AS new_number
    FROM (SELECT *, unnest(json_keys(new_row)) AS name FROM films WHERE old_row IS NOT NULL)
),
changes AS (
    SELECT kaggle_id, string_agg(name, ',' ORDER BY name) AS changed_columns
    FROM cells
    WHERE old_text IS DISTINCT FROM new_text AND (
        name IN ('runtime', 'budget', 'revenue', 'popularity', 'vote_average')
        AND abs(old_number - new_number) <= 1e-9 * greatest(abs(old_number), abs(new_number))
    ) IS NOT TRUE
    GROUP BY kaggle_id
)
SELECT kaggle_id,
    CASE WHEN old_row IS NULL THEN 'added' WHEN new_row IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    changed_columns, title
FROM films LEFT JOIN changes USING (kaggle_id)
WHERE change_type <> 'changed' OR changed_columns IS NOT NULL
