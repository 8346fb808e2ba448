-- uses: checked_rating_lines
SELECT file_name, line_no, line_text, outcome AS reason
FROM checked_rating_lines
WHERE outcome NOT IN ('loaded', 'skipped')
