-- What the three parsers make of each money, date and running time text.
-- RE2 has no lookahead, so the patterns consume one more character, and the space before "million"
-- is first turned into a \x01 that the grouped-digit form refuses.
-- uses: film_fields
WITH terms AS (
    SELECT '[\t-\r\x{85}\p{Z}]' AS s,
        '(?:January|February|March|April|May|June|July|August|September|October|November|December)' AS month_name
),
texts AS (
    SELECT doc, record_no, field_name, coalesce(array_to_string(cell, ' '), '') AS raw_text
    FROM film_fields
    WHERE cell IS NOT NULL AND field_name IN ('Box office', 'Budget', 'Release date', 'Running time')
),
found AS (
    SELECT texts.*,
        raw_text
            .regexp_replace('\$.*[-—–]([^a-z]|$)', '$\1', 'g')
            .regexp_replace('\[\d+\]' || s || '*', '', 'g')
            .regexp_replace(s || '([mb]illion)', chr(1) || '\1', 'gi')
            .regexp_replace(s, ' ', 'g')
            .regexp_extract(
                '(?i)\$ *(?:(\d+\.?\d*)[ \x01]*([mb])illi?on|(\d{1,3}(?:[,.]\d{3})+)(?:[^\x01]|$))',
                ['number', 'unit', 'digits']
            ) AS money,
        nullif(regexp_extract(raw_text, concat_ws(
            '|',
            month_name || s || '[123]\d,' || s || '\d{4}',
            '\d{4}.[01]\d.[123]\d',
            month_name || s || '\d{4}',
            '\d{4}'
        )), '') AS date_text,
        regexp_replace(date_text, s, ' ', 'g') AS spaced_date,
        raw_text
            .regexp_replace(s, ' ', 'g')
            .regexp_extract('(\d+) *ho?u?r?s? *(\d*)|(\d+) *m', ['hours', 'rest', 'minutes']) AS duration
    FROM texts, terms
)
SELECT doc, record_no, field_name, raw_text, date_text,
    CASE lower(money.unit)
        WHEN 'm' THEN try_cast(money.number AS DOUBLE) * 1e6
        WHEN 'b' THEN try_cast(money.number AS DOUBLE) * 1e9
        ELSE try_cast(replace(money.digits, ',', '') AS DOUBLE)
    END AS amount,
    CASE
        WHEN regexp_extract(date_text, '\d{4}') = '0000' THEN NULL
        WHEN regexp_matches(date_text, '^\d{4}.')
            THEN try_strptime(concat_ws('-', date_text[1:4], date_text[6:7], date_text[9:10]), '%Y-%m-%d')
        ELSE try_strptime(spaced_date, ['%B %d, %Y', '%B %Y', '%Y'])
    END::DATE AS parsed_date,
    CASE
        WHEN try_cast(duration.minutes AS DOUBLE) > 0 THEN try_cast(duration.minutes AS DOUBLE)
        ELSE concat('0', duration.hours)::DOUBLE * 60 + concat('0', duration.rest)::DOUBLE
    END AS minutes
FROM found
