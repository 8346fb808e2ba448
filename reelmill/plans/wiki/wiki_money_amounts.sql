-- uses: typed_pages
SELECT record_no, box_office, budget FROM typed_pages WHERE record_no IS NOT NULL
