-- uses: scraped_verdicts
SELECT min(record_no) AS record_no, imdb_id, count(*) AS copies
FROM scraped_verdicts
WHERE record_no IS NOT NULL AND verdict = 'film'
GROUP BY imdb_id
