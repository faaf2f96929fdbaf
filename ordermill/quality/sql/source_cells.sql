-- Every cell of the nine snapshot tables as text, with null for NaN.
WITH cells AS (
    SELECT 'shop_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_payments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_reviews)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sellers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'category_translation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM category_translation)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'geolocation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM geolocation)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       CASE WHEN table_name != 'geolocation' THEN cell
            WHEN cell = '-0.0' THEN '0.0'
            WHEN cell NOT LIKE '%nan' THEN cell END AS cell
FROM cells
