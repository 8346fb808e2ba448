-- uses: typed_entries
SELECT entry_no AS row_no, * EXCLUDE (origin, entry_no, changed_at, adult)
FROM typed_entries
WHERE origin = 'catalog' AND adult = 'False'
