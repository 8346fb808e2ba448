-- uses: valid_feed
WITH starts AS (
    SELECT user_id, rated_epoch AS first_epoch
    FROM valid_feed
    QUALIFY (rated_epoch - lag(rated_epoch) OVER (PARTITION BY user_id ORDER BY rated_epoch) <= 1800) IS NOT TRUE
)
SELECT vote.user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at,
    count(*) AS votes, avg(rating) AS mean_rating
FROM valid_feed AS vote ASOF JOIN starts ON vote.user_id = starts.user_id AND rated_epoch >= first_epoch
GROUP BY vote.user_id, first_epoch
