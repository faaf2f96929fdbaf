-- uses: parsed_orders
-- What the buyer segments are drawn from.
SELECT customer_unique_id, ((max(max(purchase)) OVER ())::DATE - max(purchase)::DATE)::INTEGER AS recency_days,
       count(DISTINCT order_id) AS orders, coalesce(sum(price) FILTER (price > 0), 0)::DECIMAL(24, 2) AS spend
FROM parsed_orders
JOIN customers USING (customer_id)
LEFT JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
WHERE purchase IS NOT NULL AND customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
