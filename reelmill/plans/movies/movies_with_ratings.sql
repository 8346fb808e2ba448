-- uses: rated_films
SELECT * EXCLUDE (row_no) FROM rated_films
