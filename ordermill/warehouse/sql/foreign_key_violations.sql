-- uses: fact_sales, dim_date
SELECT 'purchase_date_key' AS column_name, 'dim_date' AS parent_table, count(purchase_date_key) AS rows_checked,
       count(purchase_date_key) FILTER (date_key IS NULL) AS violations,
       count(DISTINCT purchase_date_key) FILTER (date_key IS NULL) AS missing_keys
FROM fact_sales LEFT JOIN dim_date ON date_key = purchase_date_key
UNION ALL
SELECT 'estimated_delivery_date_key', 'dim_date', count(estimated_delivery_date_key),
       count(estimated_delivery_date_key) FILTER (date_key IS NULL),
       count(DISTINCT estimated_delivery_date_key) FILTER (date_key IS NULL)
FROM fact_sales LEFT JOIN dim_date ON date_key = estimated_delivery_date_key
UNION ALL
SELECT 'customer_id', 'dim_customer', count(f.customer_id), count(f.customer_id) FILTER (d.customer_id IS NULL),
       count(DISTINCT f.customer_id) FILTER (d.customer_id IS NULL)
FROM fact_sales f LEFT JOIN customers d ON d.customer_id = f.customer_id
UNION ALL
SELECT 'product_id', 'dim_product', count(f.product_id), count(f.product_id) FILTER (d.product_id IS NULL),
       count(DISTINCT f.product_id) FILTER (d.product_id IS NULL)
FROM fact_sales f LEFT JOIN products d ON d.product_id = f.product_id
UNION ALL
SELECT 'seller_id', 'dim_seller', count(f.seller_id), count(f.seller_id) FILTER (d.seller_id IS NULL),
       count(DISTINCT f.seller_id) FILTER (d.seller_id IS NULL)
FROM fact_sales f LEFT JOIN sellers d ON d.seller_id = f.seller_id
