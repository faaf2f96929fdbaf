-- uses: parsed_orders
-- Each distinct line with its order's customer and purchase time and its product's English category.
SELECT line.*, customer_id, order_status, purchase, purchase_date_key,
       products.product_id IS NOT NULL AS product_known,
       coalesce(product_category_name_english, 'unknown') AS product_category
FROM (SELECT DISTINCT * FROM order_items) line
LEFT JOIN parsed_orders USING (order_id)
LEFT JOIN products ON products.product_id = line.product_id
LEFT JOIN category_translation USING (product_category_name)
