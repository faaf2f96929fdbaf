SELECT order_id, count(*) AS real_item_count, max(order_item_id) AS max_line_number
FROM order_items GROUP BY order_id
