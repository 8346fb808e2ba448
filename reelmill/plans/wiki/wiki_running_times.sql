-- uses: typed_pages
SELECT record_no, running_time FROM typed_pages WHERE record_no IS NOT NULL
