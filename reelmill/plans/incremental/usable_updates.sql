-- uses: typed_entries
SELECT * EXCLUDE (origin, entry_no, adult), entry_no AS update_no, adult = 'False' AS listed
FROM typed_entries
WHERE origin = 'update' AND adult IN ('False', 'True') AND id IS NOT NULL
