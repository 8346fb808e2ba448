-- The votes of the history and the feed that have a user, a film and a rating on the scale.
SELECT *, received_at IS NOT NULL AS in_feed,
    CASE WHEN rated_epoch BETWEEN 0 AND 253402300799 THEN make_timestamp(rated_epoch * 1000000) END AS rated_at
FROM (FROM ratings UNION ALL BY NAME FROM rating_feed)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
