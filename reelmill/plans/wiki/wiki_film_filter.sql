-- uses: scraped_verdicts
SELECT record_no, coalesce(verdict, 'malformed') AS verdict
FROM wiki_records LEFT JOIN scraped_verdicts USING (record_no)
