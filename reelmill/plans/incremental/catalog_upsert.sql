-- uses: entry_candidates
SELECT * EXCLUDE (listed, changed_at)
FROM entry_candidates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, update_no DESC) = 1 AND listed
