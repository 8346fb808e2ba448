-- uses: rated_films
SELECT row_number() OVER (ORDER BY row_no) - 1 AS row_index, * EXCLUDE (row_no) FROM rated_films
