-- The fields of film records after merging synonyms.
-- uses: scraped_verdicts, scraped_keys
WITH synonyms (target, keys) AS (
    VALUES
        ('Composer(s)', ['Theme music composer', 'Music by']),
        ('Country', ['Country of origin']),
        ('Director', ['Directed by']),
        ('Distributor', ['Distributed by']),
        ('Editor(s)', ['Edited by']),
        ('Producer(s)', ['Producer', 'Produced by']),
        ('Production company(s)', ['Productioncompany ', 'Productioncompanies ']),
        ('Release date', ['Released', 'Release Date', 'Original release']),
        ('Running time', ['Length']),
        ('Writer(s)', ['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by'])
),
ranked AS (SELECT target, unnest(keys) AS key, generate_subscripts(keys, 1) AS precedence FROM synonyms)
SELECT doc, record_no, coalesce(target, key) AS field_name, type, value,
    CASE
        WHEN type = 'ARRAY' THEN [item ->> '$' FOR item IN json_extract(value, '$[*]') IF json_type(item) = 'VARCHAR']
        WHEN type = 'VARCHAR' OR regexp_full_match(value::VARCHAR, '-?[0-9]+') THEN [value ->> '$']
    END AS cell,
    key IN (
        'Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn', 'Japanese',
        'Literally', 'Mandarin', 'McCune-Reischauer', 'Original title', 'Polish', 'Revised Romanization',
        'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish'
    ) AS is_alt_title
FROM scraped_verdicts JOIN scraped_keys USING (doc) LEFT JOIN ranked USING (key)
WHERE verdict = 'film'
QUALIFY row_number() OVER (PARTITION BY doc, field_name ORDER BY precedence NULLS LAST) = 1
