-- uses: entry_candidates
WITH counting AS (
    SELECT *, struct_pack(listed, title, budget, revenue, release_date, popularity) AS state
    FROM entry_candidates
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_no DESC) = 1
),
changes AS (
    SELECT * FROM counting
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST)
)
SELECT id, (row_number() OVER in_time)::INTEGER AS version_no, changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_to, listed, title, budget, revenue, release_date, popularity
FROM changes
WINDOW in_time AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
