SELECT order_id, billed, paid, (paid - billed)::DECIMAL(24, 2) AS difference,
       CASE WHEN billed IS NULL THEN 'no_lines' WHEN paid IS NULL THEN 'no_payments'
            ELSE ['underpaid', 'matched', 'overpaid'][sign(paid - billed) + 2] END AS status
FROM (
    SELECT order_id, (coalesce(sum(price), 0) + coalesce(sum(freight_value), 0))::DECIMAL(24, 2) AS billed
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
)
FULL JOIN (
    SELECT order_id, coalesce(sum(payment_value), 0)::DECIMAL(24, 2) AS paid
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
) USING (order_id)
