-- Every value that cannot be typed, whatever the row's adult flag.
-- uses: raw_entries
SELECT origin, entry_no, adult, column_name, raw_value,
    CASE
        WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null')
            THEN if(column_name = 'budget', 'missing', NULL)
        WHEN column_name IN ('id', 'budget', 'vote_count')
            THEN if(regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL, NULL, 'not_integer')
        WHEN column_name = 'release_date'
            THEN if(regexp_full_match(text, '\d{4}-\d\d-\d\d') AND year(try_cast(text AS DATE)) > 0, NULL, 'not_date')
        WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE))
            THEN NULL
        ELSE 'not_number'
    END AS reason
FROM (
    SELECT *, trim(coalesce(raw_value, ''), ' ') AS text
    FROM raw_entries UNPIVOT INCLUDE NULLS (
        raw_value FOR column_name IN (id, budget, vote_count, release_date, popularity, revenue, runtime, vote_average)
    )
)
WHERE reason IS NOT NULL
