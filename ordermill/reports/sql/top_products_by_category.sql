-- uses: sold_lines
SELECT product_category,
       row_number() OVER (PARTITION BY product_category ORDER BY sales_value DESC, product_id)::INTEGER AS "position",
       product_id, item_lines, sellers, sales_value,
       sales_value::DOUBLE / nullif(sum(sales_value) OVER (PARTITION BY product_category), 0)::DOUBLE AS category_share
FROM (
    SELECT product_category, product_id, count(*) AS item_lines, count(DISTINCT seller_id) AS sellers,
           coalesce(sum(price), 0)::DECIMAL(24, 2) AS sales_value
    FROM sold_lines WHERE product_known GROUP BY ALL
)
QUALIFY "position" <= 5
