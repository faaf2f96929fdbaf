-- uses: fact_sales
SELECT (SELECT count(*) FROM order_items) AS item_rows,
       (SELECT count(*) FROM fact_sales) AS fact_rows,
       (SELECT count(*) FROM order_items) = (SELECT count(*) FROM fact_sales) AS grain_ok,
       (SELECT count(*) FROM (SELECT 1 FROM fact_sales GROUP BY order_id, order_item_id HAVING count(*) > 1))
           AS duplicate_line_keys,
       (SELECT count(*) FROM fact_sales ANTI JOIN products USING (product_id)) AS orphan_products
