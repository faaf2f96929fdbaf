SELECT *
FROM (
    SELECT customer_id,
           unnest(['customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state']) AS column_name,
           unnest([s.customer_unique_id, s.customer_zip_code_prefix::VARCHAR, s.customer_city, s.customer_state])
               AS stored_value,
           unnest([o.customer_unique_id, o.customer_zip_code_prefix::VARCHAR, o.customer_city, o.customer_state])
               AS offered_value,
           feed_seq
    FROM customers s
    JOIN (FROM customer_feed QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY customer_id)) o USING (customer_id)
)
WHERE stored_value IS DISTINCT FROM offered_value
