-- uses: source_cells
SELECT table_name, column_name, cell, count(*) AS n
FROM source_cells
WHERE column_name IN ('order_id', 'customer_id', 'product_id', 'seller_id', 'product_category_name')
GROUP BY ALL
