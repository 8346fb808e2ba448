-- uses: catalog_clean, usable_updates, typed_pages
WITH RECURSIVE links AS (
    SELECT 'kaggle:' || id AS one, 'imdb:' || imdb_id AS other
    FROM (SELECT id, imdb_id FROM catalog_clean UNION SELECT id, imdb_id FROM usable_updates)
    WHERE id IS NOT NULL AND regexp_full_match(imdb_id, 'tt\d{7,}')
    UNION
    SELECT 'url:' || url, 'imdb:' || imdb_id
    FROM typed_pages
    WHERE record_no IS NOT NULL AND url <> '' AND imdb_id IS NOT NULL
),
steps AS (SELECT one, other FROM links UNION SELECT other, one FROM links),
reach AS (
    SELECT one AS node, one AS reached FROM steps
    UNION
    SELECT node, other FROM reach JOIN steps ON one = reached
)
SELECT node, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY node
