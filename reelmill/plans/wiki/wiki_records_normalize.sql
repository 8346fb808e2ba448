-- uses: film_fields
SELECT record_no, field_name, CASE type WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'list' ELSE 'scalar' END AS kind, cell
FROM film_fields
WHERE record_no IS NOT NULL AND NOT is_alt_title
