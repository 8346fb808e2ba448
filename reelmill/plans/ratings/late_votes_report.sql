SELECT received_at::DATE AS received_on,
    count(*) AS arrivals,
    count(*) - count(delay) AS untimed,
    count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay >= 0 AND delay <= 3600) AS within_hour,
    count(*) FILTER (delay > 3600 AND delay <= 86400) AS within_day,
    count(*) FILTER (delay > 86400 AND delay <= 604800) AS within_week,
    count(*) FILTER (delay > 604800) AS over_week,
    max(delay) AS max_delay_seconds
FROM (
    SELECT received_at,
        epoch(date_trunc('second', received_at))::BIGINT
            - CASE WHEN rated_epoch BETWEEN 0 AND 253402300799 THEN rated_epoch END AS delay
    FROM rating_feed
)
GROUP BY received_on
