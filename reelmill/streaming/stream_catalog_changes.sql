-- uses: usable_updates
SELECT id, update_no, changed_at, listed, title, budget, popularity, count(*) OVER (PARTITION BY id) AS updates
FROM usable_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_no DESC) = 1
