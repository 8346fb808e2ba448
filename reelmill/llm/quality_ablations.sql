-- uses: quality_report
WITH policies(policy, fatal, suspicious) AS (
    VALUES ('base-1', 3, 0), ('standard-1', 23, 488), ('strict-1', 511, 0)
), rules AS (
    SELECT 1 << unnest(range(9)) AS flag, unnest([
        'too_short', 'repeated_words', 'symbols', 'repeated_lines', 'capitals', 'few_letters', 'short_words',
        'long_words', 'unfinished_lines'
    ]) AS rule
), trials AS (
    SELECT policies.policy, rule, n_words, failures & flag <> 0 AS fails, failures & ~flag AS others,
        failures & fatal = 0 AND bit_count(failures & suspicious) <= 1 AS kept_with,
        others & fatal = 0 AND bit_count(others & suspicious) <= 1 AND NOT kept_with AS is_regained
    FROM quality_report, policies JOIN rules ON flag & (fatal | suspicious) <> 0
)
SELECT policy, rule,
    count(*) FILTER (kept_with) AS keeps,
    count(*) FILTER (fails) AS failing,
    count(*) FILTER (is_regained) AS regained,
    coalesce(sum(n_words) FILTER (is_regained), 0)::BIGINT AS regained_words,
    bit_and(others) FILTER (fails) AS always_with,
    bit_or(others) FILTER (fails) AS ever_with
FROM trials
GROUP BY policy, rule
