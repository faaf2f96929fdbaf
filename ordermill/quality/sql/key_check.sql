-- uses: points_without_nan
SELECT table_name, key_columns, n = kinds AND n = filled AS is_unique, n - kinds AS duplicate_key_rows,
       n - filled AS null_key_rows
FROM (
    SELECT 'shop_orders', 'order_id', count(*), count(DISTINCT [order_id]), count(order_id) FROM shop_orders
    UNION ALL
    SELECT 'order_items', 'order_id, order_item_id', count(*), count(DISTINCT (order_id, order_item_id)),
           count(order_id || order_item_id)
    FROM order_items
    UNION ALL
    SELECT 'order_payments', 'order_id, payment_sequential', count(*), count(DISTINCT (order_id, payment_sequential)),
           count(order_id || payment_sequential)
    FROM order_payments
    UNION ALL
    SELECT 'order_reviews', 'review_id', count(*), count(DISTINCT [review_id]), count(review_id) FROM order_reviews
    UNION ALL
    SELECT 'products', 'product_id', count(*), count(DISTINCT [product_id]), count(product_id) FROM products
    UNION ALL
    SELECT 'customers', 'customer_id', count(*), count(DISTINCT [customer_id]), count(customer_id) FROM customers
    UNION ALL
    SELECT 'sellers', 'seller_id', count(*), count(DISTINCT [seller_id]), count(seller_id) FROM sellers
    UNION ALL
    SELECT 'geolocation', 'geolocation_zip_code_prefix, geolocation_lat, geolocation_lng', count(*),
           count(DISTINCT (prefix, lat, lng)), count(prefix + lat + lng)
    FROM points_without_nan
    UNION ALL
    SELECT 'category_translation', 'product_category_name', count(*), count(DISTINCT [product_category_name]),
           count(product_category_name)
    FROM category_translation
) AS counted (table_name, key_columns, n, kinds, filled)
