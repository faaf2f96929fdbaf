-- uses: parsed_orders, items_per_order, reviews_by_order
SELECT order_id, customer_id, order_status, purchase_date_key,
       strftime(approval, '%Y%m%d')::INTEGER AS approval_date_key,
       strftime(handover, '%Y%m%d')::INTEGER AS carrier_date_key,
       strftime(delivery, '%Y%m%d')::INTEGER AS delivery_date_key, estimated_delivery_date_key,
       date_diff('second', purchase, approval) / 86400 AS approval_days,
       date_diff('second', approval, handover) / 86400 AS handling_days,
       date_diff('second', handover, delivery) / 86400 AS transit_days,
       coalesce(real_item_count, 0) AS item_count, review_score_average
FROM parsed_orders LEFT JOIN items_per_order USING (order_id) LEFT JOIN reviews_by_order USING (order_id)
