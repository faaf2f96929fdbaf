-- uses: rows_per_key
WITH listed (left_table, right_table, key_column) AS (VALUES
    ('order_items', 'shop_orders', 'order_id'),
    ('order_items', 'order_payments', 'order_id'),
    ('order_items', 'order_reviews', 'order_id'),
    ('order_items', 'products', 'product_id'),
    ('order_items', 'sellers', 'seller_id'),
    ('shop_orders', 'customers', 'customer_id'),
    ('products', 'category_translation', 'product_category_name')
), repeats AS (
    SELECT *,
           (SELECT count(*) FROM rows_per_key WHERE table_name = left_table AND column_name = key_column AND n > 1)
               AS left_repeated_keys,
           (SELECT count(*) FROM rows_per_key WHERE table_name = right_table AND column_name = key_column AND n > 1)
               AS right_repeated_keys
    FROM listed
)
SELECT repeats.*, right_repeated_keys = 0 AS many_to_one_ok,
       left_repeated_keys = 0 AND right_repeated_keys = 0 AS one_to_one_ok,
       coalesce(sum(l.n), 0)::BIGINT AS left_rows,
       coalesce(sum(l.n) FILTER (r.n IS NULL), 0)::BIGINT AS unmatched_left_rows,
       coalesce(sum(l.n * coalesce(r.n, 1)), 0)::BIGINT AS joined_rows
FROM repeats
LEFT JOIN rows_per_key l ON l.table_name = left_table AND l.column_name = key_column
LEFT JOIN rows_per_key r
    ON r.table_name = right_table AND r.column_name = l.column_name AND r.cell IS NOT DISTINCT FROM l.cell
GROUP BY ALL
