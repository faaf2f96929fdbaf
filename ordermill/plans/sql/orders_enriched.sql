-- uses: parsed_orders, state_regions
SELECT order_id, customer_id, order_status, purchase AS order_purchase_timestamp, approval AS order_approved_at,
       handover AS order_delivered_carrier_date, delivery AS order_delivered_customer_date,
       estimate AS order_estimated_delivery_date, macro_region AS customer_region,
       delivery_seconds / 86400 AS delivery_days, estimated_seconds / 86400 AS estimated_days, is_late
FROM parsed_orders
LEFT JOIN customers USING (customer_id)
LEFT JOIN state_regions ON state = customer_state
