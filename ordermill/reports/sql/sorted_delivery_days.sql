-- uses: orders_enriched
-- The values that the regional delivery quantiles are estimated from.
SELECT coalesce(customer_region, 'unknown') AS customer_region,
       date_trunc('month', order_purchase_timestamp)::DATE AS "month",
       list(delivery_days ORDER BY delivery_days) AS "days"
FROM orders_enriched WHERE delivery_days IS NOT NULL GROUP BY ALL
