-- Every JSON object of the full scrape (with a record_no) and of the daily files (with a file_name).
SELECT 'record ' || record_no AS doc, record_no, NULL AS file_name, NULL AS delivered_on, NULL AS element_no,
    record_json AS body
FROM wiki_records
WHERE CASE WHEN json_valid(record_json) THEN json_type(record_json) END = 'OBJECT'
UNION ALL
SELECT 'file ' || file_name || ' ' || element.key, NULL, file_name, delivered_on, element.key::INTEGER,
    element.value::VARCHAR
FROM wiki_files,
    json_each(CASE WHEN json_valid(content) THEN CASE json_type(content) WHEN 'ARRAY' THEN content END END) AS element
WHERE element.type = 'OBJECT'
