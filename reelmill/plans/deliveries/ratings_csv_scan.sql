-- uses: checked_rating_lines
SELECT file_name,
    try_cast(fields[1] AS BIGINT) AS user_id,
    try_cast(fields[2] AS BIGINT) AS movie_id,
    try_cast(fields[3] AS DOUBLE) AS rating,
    try_cast(fields[4] AS BIGINT) AS rated_epoch
FROM checked_rating_lines
WHERE outcome = 'loaded'
