-- uses: rows_per_key
SELECT left_table, right_table, key_column, count(left_rows) AS shared_keys,
       CASE WHEN max(left_rows) > 1 THEN if(max(right_rows) > 1, 'N:M', 'N:1')
            WHEN max(right_rows) > 1 THEN '1:N' ELSE '1:1' END AS cardinality,
       count(*) FILTER (left_rows > 1) AS left_keys_with_duplicates,
       count(*) FILTER (right_rows > 1) AS right_keys_with_duplicates
FROM (VALUES
    ('shop_orders', 'order_items', 'order_id'),
    ('shop_orders', 'order_payments', 'order_id'),
    ('shop_orders', 'order_reviews', 'order_id'),
    ('shop_orders', 'customers', 'customer_id'),
    ('order_items', 'products', 'product_id'),
    ('order_items', 'sellers', 'seller_id'),
    ('products', 'category_translation', 'product_category_name')
) AS listed (left_table, right_table, key_column)
LEFT JOIN (
    SELECT l.table_name AS left_table, r.table_name AS right_table, l.column_name AS key_column,
           l.n AS left_rows, r.n AS right_rows
    FROM rows_per_key l JOIN rows_per_key r ON l.column_name = r.column_name AND l.cell IS NOT DISTINCT FROM r.cell
) USING (left_table, right_table, key_column)
GROUP BY left_table, right_table, key_column
