SELECT order_id, coalesce(i.n, 0) AS item_rows, coalesce(p.n, 0) AS payment_rows,
       item_rows * payment_rows AS cartesian_rows, greatest(cartesian_rows - item_rows, 0) AS duplication_introduced
FROM (SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id) i
FULL JOIN (SELECT order_id, count(*) AS n FROM order_payments GROUP BY order_id) p USING (order_id)
