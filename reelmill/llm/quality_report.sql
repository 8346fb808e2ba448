WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_no, unnest(range(len(words) - 4)) AS start,
        unnest([words[i + 1:i + 5] FOR i IN range(len(words) - 4)]) AS five
    FROM split
), repeats AS (
    SELECT row_no, count(DISTINCT place) AS covered
    FROM (
        SELECT row_no, unnest(range(start, start + 5)) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1)
    )
    GROUP BY row_no
), ledger AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len([line FOR line IN lines IF regexp_matches(line, '[.!?"''”»。！？][ \t\r]*$')]) AS n_finished_lines,
        length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        list_sum([fails::BIGINT << (place - 1) FOR fails, place IN [
            n_words < 10,
            100 * n_repeat_words > 20 * n_words,
            100 * n_symbols > 25 * n_words,
            100 * n_dup_lines > 30 * n_lines,
            100 * n_capitals > 50 * n_letters,
            100 * n_letters < 60 * word_chars,
            word_chars < 2 * n_words,
            word_chars > 15 * n_words,
            100 * n_finished_lines < 12 * n_lines
        ]])::BIGINT AS failures
    FROM split LEFT JOIN repeats USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failures & 3 <> 0 AS base_failed,
    -- Bits 0, 1, 2 and 4 are fatal; one of the others is tolerated.
    failures & 23 = 0 AND bit_count(failures) <= 1 AS kept,
    n_lines, n_finished_lines, n_letters, n_capitals, failures, 'standard-1' AS policy
FROM ledger
