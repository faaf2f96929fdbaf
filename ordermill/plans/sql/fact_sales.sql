-- uses: parsed_orders, payments_by_order, reviews_by_order
SELECT order_id, order_item_id, product_id, seller_id, customer_id, order_status, shipping_limit_date,
       purchase AS order_purchase_timestamp, approval AS order_approved_at,
       handover AS order_delivered_carrier_date, delivery AS order_delivered_customer_date,
       estimate AS order_estimated_delivery_date, purchase_date_key, estimated_delivery_date_key,
       price, freight_value, price AS sales_value, freight_value AS freight_total,
       count(*) OVER (PARTITION BY order_id) AS item_count,
       delivery_seconds / 86400 AS delivery_days, estimated_seconds / 86400 AS estimated_days, is_late,
       payment_value_total, payment_count, payment_installments_max, payment_types,
       review_score_average, review_count
FROM order_items
LEFT JOIN parsed_orders USING (order_id)
LEFT JOIN payments_by_order USING (order_id)
LEFT JOIN reviews_by_order USING (order_id)
