-- uses: dim_customer, dim_seller, judged_products, dim_date, fact_sales, rounded_order_measures
SELECT table_name, rule_name, n AS rows_checked, violations
FROM (
    SELECT 'dim_customer' AS table_name, count(*) AS n,
           count(*) FILTER (customer_region NOT IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul', 'unknown'))
               AS customer_region
    FROM dim_customer
    UNION ALL BY NAME
    SELECT 'dim_seller' AS table_name, count(*) AS n,
           count(*) FILTER (seller_region NOT IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul', 'unknown'))
               AS seller_region
    FROM dim_seller
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name, count(*) AS n, count(*) FILTER (breaks_check) AS measures FROM judged_products
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) AS n,
           count(*) FILTER (d.quarter NOT BETWEEN 1 AND 4) AS "quarter",
           count(*) FILTER (d.month NOT BETWEEN 1 AND 12) AS "month",
           count(*) FILTER (d.week NOT BETWEEN 1 AND 53) AS "week",
           count(*) FILTER (d.day NOT BETWEEN 1 AND 31) AS "day",
           count(*) FILTER (d.day_of_week NOT BETWEEN 0 AND 6) AS day_of_week
    FROM dim_date d
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name, count(*) AS n,
           count(*) FILTER (f.price < 0) AS price, count(*) FILTER (f.freight_value < 0) AS freight_value,
           count(*) FILTER (f.sales_value < 0) AS sales_value, count(*) FILTER (f.freight_total < 0) AS freight_total,
           count(*) FILTER (f.item_count <= 0) AS item_count, count(*) FILTER (f.order_item_id <= 0) AS order_item_id,
           count(*) FILTER (r.review_score_average NOT BETWEEN 1 AND 5) AS review_score_average
    FROM fact_sales f LEFT JOIN rounded_order_measures r USING (order_id)
) UNPIVOT (violations FOR rule_name IN (COLUMNS(* EXCLUDE (table_name, n))))
