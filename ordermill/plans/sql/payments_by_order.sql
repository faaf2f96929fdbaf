SELECT order_id, coalesce(sum(payment_value), 0)::DECIMAL(24, 2) AS payment_value_total,
       count(payment_sequential) AS payment_count, max(payment_installments) AS payment_installments_max,
       string_agg(DISTINCT payment_type, '|' ORDER BY payment_type) AS payment_types
FROM order_payments GROUP BY order_id
