-- uses: category_metrics, payment_type_distribution, delivery_kpis
SELECT count(*) AS item_lines, count(DISTINCT order_id) AS orders,
       coalesce(sum(price), 0)::DECIMAL(24, 2) AS sales_value,
       (SELECT category FROM category_metrics ORDER BY sales_volume DESC, category LIMIT 1) AS top_category,
       (SELECT payment_type FROM payment_type_distribution WHERE "position" = 1) AS top_payment_type,
       (SELECT k.orders FROM delivery_kpis k) AS comparable_orders,
       (SELECT k.late_pct FROM delivery_kpis k) AS late_pct
FROM order_items
