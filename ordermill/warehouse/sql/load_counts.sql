-- uses: judged_lines, dim_date
-- Per table: the rows offered, the rows accepted, and the distinct keys among those.
SELECT 'dim_customer' AS table_name, count(*) AS offered, count(*) FILTER (NOT rejected) AS accepted,
       count(*) FILTER (NOT rejected) AS new_keys
FROM judged_customers
UNION ALL
SELECT 'dim_product', count(*), count(*) FILTER (NOT rejected), count(*) FILTER (NOT rejected) FROM judged_products
UNION ALL
SELECT 'dim_seller', count(*), count(*) FILTER (NOT rejected), count(*) FILTER (NOT rejected) FROM judged_sellers
UNION ALL
SELECT 'dim_date', count(*), count(*), count(*) FROM dim_date
UNION ALL
SELECT 'fact_sales', count(*), count(*) FILTER (NOT rejected),
       count(DISTINCT (order_id, order_item_id)) FILTER (NOT rejected)
FROM judged_lines
