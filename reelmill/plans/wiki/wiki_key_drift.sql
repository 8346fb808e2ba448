-- uses: scraped_objects, scraped_keys
SELECT key AS raw_key,
    count(record_no) AS base_records,
    count(file_name) AS daily_records,
    count(record_no) / (SELECT greatest(count(record_no), 1) FROM scraped_objects) AS base_share,
    count(file_name) / (SELECT greatest(count(file_name), 1) FROM scraped_objects) AS daily_share,
    CASE WHEN base_records = 0 THEN 'new' WHEN daily_records = 0 THEN 'gone' ELSE 'both' END AS status
FROM scraped_objects JOIN scraped_keys USING (doc)
GROUP BY key
