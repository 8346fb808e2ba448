-- The rows of the catalog and, once each, of its update log.
SELECT 'catalog' AS origin, row_no AS entry_no, * EXCLUDE (row_no) FROM film_catalog
UNION ALL BY NAME
SELECT DISTINCT 'update' AS origin, update_no AS entry_no, * EXCLUDE (update_no) FROM catalog_updates
