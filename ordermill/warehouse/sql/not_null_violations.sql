-- uses: dim_customer, dim_product, dim_seller, dim_date, fact_sales
SELECT table_name, name AS column_name, n AS rows_checked, n - value AS violations
FROM (
    SELECT 'dim_customer' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM dim_customer
    UNION ALL BY NAME SELECT 'dim_seller' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM dim_seller
    UNION ALL BY NAME SELECT 'dim_date' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM dim_date
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name, count(*) AS n, count(COLUMNS('^product_(key|id|category)')) FROM dim_product
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name, count(*) AS n,
           count(COLUMNS('_id$|_key$|^order_(status|purchase|estimated)|^price|^freight|^sales|^item_count'))
    FROM fact_sales
) UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (table_name, n))))
