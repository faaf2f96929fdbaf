SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id,
       coalesce(product_category_name, 'unknown') AS product_category_name,
       coalesce(product_category_name_english, 'unknown') AS product_category_name_english,
       products.* EXCLUDE (product_id, product_category_name)
FROM products LEFT JOIN category_translation USING (product_category_name)
