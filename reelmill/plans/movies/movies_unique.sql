-- uses: movies_reconciled
SELECT *, count(*) OVER (PARTITION BY kaggle_id) AS copies
FROM movies_reconciled
WHERE kaggle_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY kaggle_id)
