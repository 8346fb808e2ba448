-- uses: film_fields
SELECT record_no, field_name AS title_key, cell AS titles,
    (count(*) OVER (PARTITION BY record_no))::INTEGER AS keys_in_record
FROM film_fields
WHERE record_no IS NOT NULL AND is_alt_title
