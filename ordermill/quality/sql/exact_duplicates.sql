-- uses: points_without_nan
SELECT table_name, n AS row_count, n - kinds AS exact_duplicate_rows,
       100 * (n - kinds) / nullif(n, 0) AS exact_duplicate_pct
FROM (
    SELECT 'shop_orders', count(*), count(DISTINCT t) FROM shop_orders t
    UNION ALL SELECT 'order_items', count(*), count(DISTINCT t) FROM order_items t
    UNION ALL SELECT 'order_payments', count(*), count(DISTINCT t) FROM order_payments t
    UNION ALL SELECT 'order_reviews', count(*), count(DISTINCT t) FROM order_reviews t
    UNION ALL SELECT 'products', count(*), count(DISTINCT t) FROM products t
    UNION ALL SELECT 'customers', count(*), count(DISTINCT t) FROM customers t
    UNION ALL SELECT 'sellers', count(*), count(DISTINCT t) FROM sellers t
    UNION ALL SELECT 'category_translation', count(*), count(DISTINCT t) FROM category_translation t
    UNION ALL SELECT 'geolocation', count(*), count(DISTINCT t) FROM points_without_nan t
) AS counted (table_name, n, kinds)
