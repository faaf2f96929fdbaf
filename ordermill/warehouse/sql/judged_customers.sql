-- uses: dim_customer
SELECT *,
       customer_unique_id IS NULL OR customer_zip_code_prefix IS NULL OR customer_city IS NULL
           OR customer_state IS NULL AS breaks_not_null,
       false AS breaks_check,
       (length(customer_id) > 32 OR length(customer_unique_id) > 32 OR length(customer_city) > 120
           OR length(customer_state) > 2) IS TRUE AS breaks_type,
       breaks_not_null OR breaks_type AS rejected
FROM dim_customer
