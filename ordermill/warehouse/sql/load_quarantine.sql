-- uses: judged_lines
SELECT 'fact_sales' AS table_name, order_id AS row_id, order_item_id, count(*) AS copies,
       has_null AS breaks_not_null, out_of_range AS breaks_check, does_not_fit AS breaks_type,
       dangles AS breaks_foreign_key
FROM judged_lines WHERE rejected GROUP BY ALL
UNION ALL
SELECT 'dim_customer', customer_id, NULL, 1, breaks_not_null, breaks_check, breaks_type, false
FROM judged_customers WHERE rejected
UNION ALL
SELECT 'dim_product', product_id, NULL, 1, breaks_not_null, breaks_check, breaks_type, false
FROM judged_products WHERE rejected
UNION ALL
SELECT 'dim_seller', seller_id, NULL, 1, breaks_not_null, breaks_check, breaks_type, false
FROM judged_sellers WHERE rejected
