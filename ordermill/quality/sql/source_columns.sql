SELECT table_name, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS dtype
FROM information_schema.columns
WHERE table_name IN ('shop_orders', 'order_items', 'order_payments', 'order_reviews', 'products', 'customers',
                     'sellers', 'category_translation', 'geolocation')
