-- uses: dim_product
SELECT *,
       false AS breaks_not_null,
       (least(product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
              product_length_cm, product_height_cm, product_width_cm) < 0) IS TRUE AS breaks_check,
       length(product_id) > 32 OR length(product_category_name) > 100
           OR length(product_category_name_english) > 100 AS breaks_type,
       breaks_check OR breaks_type AS rejected
FROM dim_product
