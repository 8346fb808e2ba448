-- Every film record of the full scrape and the daily files, typed.
-- uses: scraped_verdicts, film_fields, parsed_values
SELECT film.record_no, file_name, delivered_on, element_no, imdb_id,
    max(cell[1]) FILTER (field_name = 'url' AND type = 'VARCHAR') AS url,
    max(cell[1]) FILTER (field_name = 'title' AND type = 'VARCHAR') AS title,
    max(cell[1]) FILTER (field_name = 'imdb_link' AND type = 'VARCHAR') AS imdb_link,
    max(amount) FILTER (field_name = 'Box office') AS box_office,
    max(amount) FILTER (field_name = 'Budget') AS budget,
    max(parsed_date) FILTER (field_name = 'Release date') AS release_date,
    max(minutes) FILTER (field_name = 'Running time') AS running_time,
    max(cell) FILTER (field_name = 'Language') AS languages,
    max(cell) FILTER (field_name = 'Production company(s)') AS production_companies,
    max(cell) FILTER (field_name = 'Country') AS country,
    max(cell) FILTER (field_name = 'Distributor') AS distributor,
    max(cell) FILTER (field_name = 'Producer(s)') AS producers,
    max(cell) FILTER (field_name = 'Director') AS director,
    max(cell) FILTER (field_name = 'Starring') AS starring,
    max(cell) FILTER (field_name = 'Cinematography') AS cinematography,
    max(cell) FILTER (field_name = 'Editor(s)') AS editors,
    max(cell) FILTER (field_name = 'Writer(s)') AS writers,
    max(cell) FILTER (field_name = 'Composer(s)') AS composers,
    max(cell) FILTER (field_name = 'Based on') AS based_on
FROM scraped_verdicts AS film JOIN film_fields USING (doc) LEFT JOIN parsed_values USING (doc, field_name)
GROUP BY ALL
