-- uses: state_regions
SELECT customer_id, (row_number() OVER arrival)::INTEGER AS "version",
       customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       coalesce(macro_region, 'unknown') AS customer_region,
       received_at AS valid_from, lead(received_at) OVER arrival AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT *, (customer_unique_id, customer_zip_code_prefix, customer_city, customer_state) AS attributes
    FROM (SELECT * FROM customer_feed UNION ALL BY NAME SELECT * FROM customers)
    QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY customer_id ORDER BY received_at NULLS FIRST, feed_seq)
)
LEFT JOIN state_regions ON state = customer_state
WINDOW arrival AS (PARTITION BY customer_id ORDER BY received_at NULLS FIRST, feed_seq)
