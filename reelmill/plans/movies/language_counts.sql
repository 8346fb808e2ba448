-- uses: movies_reconciled, wiki_first_per_film, film_fields
SELECT coalesce(json(value)::VARCHAR, 'null') AS language_json, count(*) AS films,
    rank() OVER (ORDER BY count(*) DESC) AS place
FROM movies_reconciled
JOIN wiki_first_per_film USING (imdb_id)
LEFT JOIN (FROM film_fields WHERE field_name = 'Language') USING (record_no)
GROUP BY language_json
