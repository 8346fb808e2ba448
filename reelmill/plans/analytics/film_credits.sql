-- uses: movies_unique
SELECT kaggle_id, credit,
    name.regexp_replace('\[\d+\][\t-\r\x{85}\p{Z}]*', '', 'g')
        .regexp_replace('^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS person,
    min(place)::INTEGER AS billing
FROM (
    SELECT kaggle_id, credit, unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM movies_unique
    UNPIVOT (names FOR credit IN (producers, director, starring, cinematography, editors, writers, composers))
)
WHERE person <> ''
GROUP BY ALL
