SELECT from_status, order_status AS to_status, count(*) AS transitions,
       avg(seconds) / 86400 AS mean_days, quantile_cont(seconds, 0.5) / 86400 AS median_days
FROM (
    SELECT order_status, lag(order_status) OVER history AS from_status,
           date_diff('second', lag(changed_at) OVER history, changed_at) AS seconds
    FROM (FROM order_feed QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY order_id, changed_at))
    WINDOW history AS (PARTITION BY order_id ORDER BY changed_at)
)
WHERE seconds IS NOT NULL
GROUP BY ALL
