-- uses: state_regions
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customers.*,
       coalesce(macro_region, 'unknown') AS customer_region
FROM customers LEFT JOIN state_regions ON state = customer_state
