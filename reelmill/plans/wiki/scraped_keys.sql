-- The last value of each top-level key.
-- uses: scraped_objects
SELECT doc, entry.key, entry.type, entry.value
FROM scraped_objects, json_each(body) AS entry
QUALIFY entry.id = max(entry.id) OVER (PARTITION BY doc, entry.key)
