-- uses: dim_customer, dim_product, dim_seller, fact_sales
SELECT table_name, column_name, kind, count(cell) AS rows_checked,
       count(*) FILTER (CASE kind
           WHEN 'length' THEN length(cell) > bound
           WHEN 'format' THEN cell IS NOT NULL AND moment IS NULL
           WHEN 'range' THEN try_cast(cell AS DECIMAL(38, 2)) >= bound
               OR try_cast(cell AS DECIMAL(38, 2)) <= if(bound = 32768, -32769, -bound)
       END) AS violations
FROM (
    SELECT table_name, unnest(string_split(names, ' ')) AS column_name, kind, bound
    FROM (VALUES
        ('dim_customer', 'customer_id customer_unique_id', 'length', 32),
        ('dim_customer', 'customer_city', 'length', 120),
        ('dim_customer', 'customer_state', 'length', 2),
        ('dim_product', 'product_id', 'length', 32),
        ('dim_product', 'product_category_name product_category_name_english', 'length', 100),
        ('dim_seller', 'seller_id', 'length', 32),
        ('dim_seller', 'seller_city', 'length', 120),
        ('dim_seller', 'seller_state', 'length', 2),
        ('fact_sales', 'order_id product_id seller_id customer_id', 'length', 32),
        ('fact_sales', 'order_status', 'length', 20),
        ('fact_sales', 'payment_types', 'length', 120),
        ('fact_sales', 'order_item_id item_count payment_count payment_installments_max', 'range', 32768),
        ('fact_sales', 'payment_value_total', 'range', 1000000000000),
        ('fact_sales', 'shipping_limit_date', 'format', NULL)
    ) AS listed (table_name, names, kind, bound)
)
LEFT JOIN (
    FROM (
        SELECT 'dim_customer' AS table_name, COLUMNS(*)::VARCHAR FROM dim_customer
        UNION ALL BY NAME SELECT 'dim_product' AS table_name, COLUMNS(*)::VARCHAR FROM dim_product
        UNION ALL BY NAME SELECT 'dim_seller' AS table_name, COLUMNS(*)::VARCHAR FROM dim_seller
        UNION ALL BY NAME SELECT 'fact_sales' AS table_name, COLUMNS(*)::VARCHAR FROM fact_sales
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
) USING (table_name, column_name)
LEFT JOIN valid_times ON written = cell
GROUP BY table_name, column_name, kind
