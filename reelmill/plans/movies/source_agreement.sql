-- uses: fill_provenance
SELECT metric,
    count(*) AS pairs,
    count(*) FILTER (catalog_value > 0) AS catalog_known,
    count(*) FILTER (wiki_value > 0) AS wiki_known,
    count(*) FILTER (known) AS both_known,
    avg(abs(catalog_value - wiki_value) / nullif(greatest(catalog_value, wiki_value), 0)) FILTER (known) AS mean_gap,
    CASE WHEN count(DISTINCT catalog_value) FILTER (known) > 1 AND count(DISTINCT wiki_value) FILTER (known) > 1
        THEN corr(catalog_value, wiki_value) FILTER (known)
    END AS correlation
FROM (SELECT *, catalog_value > 0 AND wiki_value > 0 AS known FROM fill_provenance)
GROUP BY metric
