-- uses: parsed_orders, reviews_by_order
SELECT seller_id, coalesce(n_lines, 0) AS item_lines, coalesce(n_orders, 0) AS orders,
       coalesce(sales, 0)::DECIMAL(24, 2) AS sales_value, coalesce(n_missed, 0) AS late_handover_lines,
       coalesce(n_delivered, 0) AS delivered_orders, late_pct, average_review_score
FROM sellers
LEFT JOIN (
    SELECT seller_id, count(*) AS n_lines, sum(price) AS sales, count(*) FILTER (handover > moment) AS n_missed
    FROM (SELECT DISTINCT * FROM order_items)
    LEFT JOIN parsed_orders USING (order_id)
    LEFT JOIN valid_times ON written = shipping_limit_date
    GROUP BY seller_id
) USING (seller_id)
LEFT JOIN (
    SELECT seller_id, count(*) AS n_orders, count(delivery > estimate) AS n_delivered,
           100 * avg((delivery > estimate)::INTEGER) AS late_pct, avg(review_score_average) AS average_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM order_items)
    LEFT JOIN parsed_orders USING (order_id)
    LEFT JOIN reviews_by_order USING (order_id)
    GROUP BY seller_id
) USING (seller_id)
