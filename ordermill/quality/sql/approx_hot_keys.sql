SELECT column_name, key_value, count(*) AS rows_estimate,
       (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS column_rows
FROM order_items UNPIVOT (key_value FOR column_name IN (order_id, product_id, seller_id))
GROUP BY column_name, key_value
QUALIFY rows_estimate * 100 >= column_rows
