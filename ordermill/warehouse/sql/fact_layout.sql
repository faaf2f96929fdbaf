-- uses: sold_lines
WITH entries AS (
    SELECT order_id, price, unnest(['date', 'status', 'customer', 'product', 'seller']) AS lookup,
           unnest([strftime(purchase, '%Y-%m'), order_status, customer_id, product_id, seller_id]) AS lookup_value
    FROM sold_lines
), busiest AS (
    SELECT lookup, lookup_value AS id FROM entries WHERE lookup_value IS NOT NULL GROUP BY lookup, lookup_value
    QUALIFY row_number() OVER (PARTITION BY lookup ORDER BY count(*) DESC, lookup_value) = 1
), asked AS (
    SELECT lookup, coalesce(fixed, id) AS lookup_value
    FROM (VALUES ('date', '2024-11'), ('status', 'canceled'), ('customer', NULL), ('product', NULL), ('seller', NULL))
        AS listed (lookup, fixed)
    LEFT JOIN busiest USING (lookup)
)
SELECT lookup, lookup_value, count(order_id) AS item_lines, count(DISTINCT order_id) AS orders,
       coalesce(sum(price), 0)::DECIMAL(24, 2) AS sales_value
FROM asked LEFT JOIN entries USING (lookup, lookup_value)
GROUP BY ALL
