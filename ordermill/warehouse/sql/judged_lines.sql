-- uses: fact_sales, rounded_order_measures, judged_customers, judged_products, judged_sellers
SELECT f.*,
       f.product_id IS NULL OR f.seller_id IS NULL OR f.customer_id IS NULL OR order_status IS NULL
           OR order_purchase_timestamp IS NULL OR order_estimated_delivery_date IS NULL
           OR price IS NULL OR freight_value IS NULL AS has_null,
       (price < 0 OR freight_value < 0 OR order_item_id < 1
           OR r.review_score_average NOT BETWEEN 1 AND 5) IS TRUE AS out_of_range,
       (greatest(length(order_id), length(f.product_id), length(f.seller_id), length(f.customer_id)) > 32
           OR length(order_status) > 20 OR length(payment_types) > 120
           OR greatest(order_item_id, item_count, payment_count, payment_installments_max) > 32767
           OR least(order_item_id, payment_installments_max) < -32768
           OR abs(payment_value_total) >= 1000000000000
           OR (shipping_limit_date IS NOT NULL AND moment IS NULL)) IS TRUE AS does_not_fit,
       (f.customer_id IS NOT NULL AND c.rejected IS NOT FALSE) OR (f.product_id IS NOT NULL AND p.rejected IS NOT FALSE)
           OR (f.seller_id IS NOT NULL AND s.rejected IS NOT FALSE) AS dangles,
       has_null OR out_of_range OR does_not_fit OR dangles AS rejected
FROM fact_sales f
LEFT JOIN rounded_order_measures r USING (order_id)
LEFT JOIN valid_times ON written = shipping_limit_date
LEFT JOIN judged_customers c ON c.customer_id = f.customer_id
LEFT JOIN judged_products p ON p.product_id = f.product_id
LEFT JOIN judged_sellers s ON s.seller_id = f.seller_id
