-- uses: typed_pages, wiki_first_per_film
SELECT imdb_id, delivered_on, file_name, element_no, title, budget, release_date,
    count(*) OVER (PARTITION BY imdb_id) AS sightings
FROM typed_pages ANTI JOIN wiki_first_per_film USING (imdb_id)
WHERE imdb_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY delivered_on, file_name, element_no) = 1
