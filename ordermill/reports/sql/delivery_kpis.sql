-- uses: parsed_orders
SELECT count(*) AS orders,
       avg(delivery_seconds) / 86400 AS mean_delivery_days,
       median(delivery_seconds) / 86400 AS median_delivery_days,
       avg(estimated_seconds) / 86400 AS mean_estimated_days,
       median(estimated_seconds) / 86400 AS median_estimated_days,
       100 * avg(is_late::INTEGER) AS late_pct
FROM parsed_orders WHERE delivery_seconds + estimated_seconds IS NOT NULL
