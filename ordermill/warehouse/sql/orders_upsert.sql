WITH winners AS (
    SELECT * EXCLUDE (feed_seq, received_at, changed_at) FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, feed_seq DESC) = 1
), changed AS (
    SELECT * FROM winners EXCEPT SELECT * FROM shop_orders
)
SELECT *, if(order_id IN (SELECT order_id FROM shop_orders), 'updated', 'inserted') AS "action" FROM changed
UNION ALL
SELECT *, 'unchanged' FROM shop_orders ANTI JOIN changed USING (order_id)
