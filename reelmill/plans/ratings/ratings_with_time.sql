SELECT *, CASE WHEN rated_epoch BETWEEN 0 AND 253402300799 THEN make_timestamp(rated_epoch * 1000000) END AS rated_at
FROM ratings
