-- uses: movies_unique
SELECT kaggle_id, attribute, quoted[2:-2] AS label, min(place)::INTEGER AS list_no
FROM (
    SELECT kaggle_id, attribute, unnest(names) AS quoted, generate_subscripts(names, 1) AS place
    FROM (
        SELECT kaggle_id, attribute, regexp_extract_all(text, $$'name': ('[^']*'|"[^"]*")$$, 1) AS names
        FROM movies_unique
        UNPIVOT (text FOR attribute IN (genres, production_companies, production_countries, spoken_languages))
    )
)
WHERE length(quoted) > 2
GROUP BY ALL
