-- uses: typed_pages, wiki_first_per_film
SELECT * EXCLUDE (file_name, delivered_on, element_no)
FROM typed_pages SEMI JOIN wiki_first_per_film USING (record_no)
