-- Each id's first catalog row and all its usable updates.
-- uses: catalog_clean, usable_updates
SELECT * EXCLUDE (row_no), true AS listed
FROM catalog_clean
WHERE id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
UNION ALL BY NAME
SELECT * FROM usable_updates
