-- uses: state_regions
SELECT row_number() OVER (ORDER BY load_month NULLS FIRST, customer_id) AS customer_key, member.* EXCLUDE (load_month),
       coalesce(macro_region, 'unknown') AS customer_region, load_month
FROM (
    SELECT *, NULL::DATE AS load_month FROM customers
    UNION ALL
    (SELECT * EXCLUDE (feed_seq, received_at), date_trunc('month', received_at)::DATE
     FROM customer_feed ANTI JOIN customers USING (customer_id)
     QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date_trunc('month', received_at), feed_seq) = 1)
) member
LEFT JOIN state_regions ON state = customer_state
