SELECT payment_type, count(*) AS payments,
       row_number() OVER (ORDER BY count(*) DESC, payment_type)::INTEGER AS "position"
FROM order_payments WHERE payment_type IS NOT NULL GROUP BY payment_type
