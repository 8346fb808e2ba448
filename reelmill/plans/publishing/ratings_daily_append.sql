-- uses: ratings_csv_scan
SELECT movie_id, count(*) AS stored_rows, count(file_name) AS appended_rows
FROM (FROM ratings UNION ALL BY NAME FROM ratings_csv_scan)
GROUP BY movie_id
