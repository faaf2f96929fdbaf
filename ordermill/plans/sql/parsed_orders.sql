-- uses: valid_times
SELECT order_id, customer_id, order_status,
       p.moment AS purchase, a.moment AS approval, h.moment AS handover, d.moment AS delivery, e.moment AS estimate,
       strftime(p.moment, '%Y%m%d')::INTEGER AS purchase_date_key,
       strftime(e.moment, '%Y%m%d')::INTEGER AS estimated_delivery_date_key,
       date_diff('second', p.moment, d.moment) AS delivery_seconds,
       date_diff('second', p.moment, e.moment) AS estimated_seconds,
       coalesce(d.moment > e.moment, false) AS is_late
FROM shop_orders
LEFT JOIN valid_times p ON p.written = order_purchase_timestamp
LEFT JOIN valid_times a ON a.written = order_approved_at
LEFT JOIN valid_times h ON h.written = order_delivered_carrier_date
LEFT JOIN valid_times d ON d.written = order_delivered_customer_date
LEFT JOIN valid_times e ON e.written = order_estimated_delivery_date
