-- uses: dim_seller
SELECT *,
       seller_zip_code_prefix IS NULL OR seller_city IS NULL OR seller_state IS NULL AS breaks_not_null,
       false AS breaks_check,
       (length(seller_id) > 32 OR length(seller_city) > 120 OR length(seller_state) > 2) IS TRUE AS breaks_type,
       breaks_not_null OR breaks_type AS rejected
FROM dim_seller
