-- uses: typed_pages, parsed_values
SELECT record_no, date_text, release_date
FROM typed_pages LEFT JOIN (FROM parsed_values WHERE field_name = 'Release date') USING (record_no)
WHERE record_no IS NOT NULL
