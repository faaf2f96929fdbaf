-- uses: state_regions
SELECT row_number() OVER (ORDER BY seller_id) AS seller_key, sellers.*,
       coalesce(macro_region, 'unknown') AS seller_region
FROM sellers LEFT JOIN state_regions ON state = seller_state
