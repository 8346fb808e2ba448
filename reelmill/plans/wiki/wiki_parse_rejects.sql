-- uses: parsed_values
SELECT record_no, field_name, raw_text,
    CASE
        WHEN field_name IN ('Box office', 'Budget') AND amount IS NULL THEN 'no_amount'
        WHEN field_name = 'Release date' AND date_text IS NULL THEN 'no_date'
        WHEN field_name = 'Release date' AND parsed_date IS NULL THEN 'impossible_date'
        WHEN field_name = 'Running time' AND minutes = 0 THEN 'no_duration'
    END AS reason
FROM parsed_values
WHERE record_no IS NOT NULL AND reason IS NOT NULL
