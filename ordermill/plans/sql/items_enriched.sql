-- uses: orders_enriched, state_regions
SELECT order_items.*, customer_id, customer_region, order_purchase_timestamp, sellers.* EXCLUDE (seller_id),
       products.* EXCLUDE (product_id), product_category_name_english, macro_region AS seller_region
FROM order_items
LEFT JOIN orders_enriched USING (order_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
LEFT JOIN state_regions ON state = seller_state
