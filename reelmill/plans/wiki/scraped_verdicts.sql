-- uses: scraped_objects, scraped_keys
SELECT doc, record_no, file_name, delivered_on, element_no,
    CASE
        WHEN count(*) FILTER (key IN ('Director', 'Directed by')) = 0 THEN 'no_director'
        WHEN count(*) FILTER (key = 'imdb_link') = 0 THEN 'no_link'
        WHEN count(*) FILTER (key = 'No. of episodes') > 0 THEN 'series'
        ELSE 'film'
    END AS verdict,
    nullif(max(regexp_extract(value ->> '$', 'tt[0-9]{7}')) FILTER (key = 'imdb_link' AND type = 'VARCHAR'), '')
        AS imdb_id
FROM scraped_objects LEFT JOIN scraped_keys USING (doc)
GROUP BY doc, record_no, file_name, delivered_on, element_no
