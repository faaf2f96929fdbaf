SELECT entity, state, count(*) AS records,
       row_number() OVER (PARTITION BY entity ORDER BY count(*), state)::INTEGER AS "position"
FROM (
    SELECT 'customers' AS entity, customer_state AS state FROM customers
    UNION ALL SELECT 'sellers', seller_state FROM sellers
)
WHERE state IS NOT NULL
GROUP BY entity, state
