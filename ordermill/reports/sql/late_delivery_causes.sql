-- uses: parsed_orders, valid_times
SELECT date_trunc('month', purchase)::DATE AS "month",
       CASE WHEN handover IS NULL OR deadline IS NULL THEN 'unknown'
            WHEN handover <= deadline THEN 'carrier'
            WHEN delivery - (handover - deadline) <= estimate THEN 'seller'
            ELSE 'both' END AS cause,
       count(*) AS late_orders, avg(date_diff('second', estimate, delivery)) / 86400 AS mean_days_late
FROM parsed_orders
LEFT JOIN (
    SELECT order_id, max(moment) AS deadline FROM order_items JOIN valid_times ON written = shipping_limit_date GROUP BY 1
) USING (order_id)
WHERE is_late AND purchase IS NOT NULL
GROUP BY ALL
