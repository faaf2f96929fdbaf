SELECT product_id, sales_value, above::DOUBLE / everything::DOUBLE AS share_above,
       CASE WHEN above < 0.80 * everything THEN 'A' WHEN above < 0.95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, sum(sales_value) OVER () AS everything,
           sum(sales_value) OVER (ORDER BY sales_value DESC) - sum(sales_value) OVER (PARTITION BY sales_value) AS above
    FROM (
        SELECT product_id, sum(price)::DECIMAL(24, 2) AS sales_value
        FROM (SELECT DISTINCT * FROM order_items) WHERE price > 0 AND product_id IS NOT NULL GROUP BY product_id
    )
)
