-- uses: wiki_first_per_film, wiki_field_profile, wiki_records_normalize
SELECT record_no, field_name, cell
FROM (
    SELECT record_no, field_name
    FROM wiki_first_per_film, wiki_field_profile
    WHERE kept AND field_name NOT IN ('imdb_id', 'alt_titles')
) LEFT JOIN wiki_records_normalize USING (record_no, field_name)
