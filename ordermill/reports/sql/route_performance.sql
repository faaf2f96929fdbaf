-- uses: parsed_orders
SELECT seller_state, customer_state, count(*) AS shipments, coalesce(sum(freight), 0)::DECIMAL(24, 2) AS freight_value,
       quantile_cont(delivery_seconds / 86400, 0.5) AS median_days,
       quantile_cont(delivery_seconds / 86400, 0.9) AS p90_days, 100 * avg(is_late::INTEGER) AS late_pct
FROM (SELECT order_id, seller_id, sum(freight_value) AS freight FROM (SELECT DISTINCT * FROM order_items) GROUP BY ALL)
JOIN parsed_orders USING (order_id)
JOIN sellers USING (seller_id)
JOIN customers USING (customer_id)
WHERE delivery_seconds + estimated_seconds IS NOT NULL AND seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY ALL
