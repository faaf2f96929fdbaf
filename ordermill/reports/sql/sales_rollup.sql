-- uses: sold_lines, state_regions
SELECT "year", customer_region, product_category, count(*) AS item_lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS buyers, coalesce(sum(price), 0)::DECIMAL(24, 2) AS sales_value,
       coalesce(sum(freight_value), 0)::DECIMAL(24, 2) AS freight_value
FROM (
    SELECT *, year(purchase)::INTEGER AS "year", coalesce(macro_region, 'unknown') AS customer_region
    FROM sold_lines LEFT JOIN customers USING (customer_id) LEFT JOIN state_regions ON state = customer_state
    WHERE purchase IS NOT NULL
)
GROUP BY CUBE ("year", customer_region, product_category)
HAVING count(*) > 0
