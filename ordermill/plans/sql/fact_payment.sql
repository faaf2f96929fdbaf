-- uses: parsed_orders
SELECT payment.*, customer_id, purchase_date_key,
       payment_value::DOUBLE / nullif(sum(payment_value) OVER (PARTITION BY order_id), 0)::DOUBLE AS order_share
FROM (SELECT *, count(*) AS copies FROM order_payments GROUP BY ALL) payment
LEFT JOIN parsed_orders USING (order_id)
