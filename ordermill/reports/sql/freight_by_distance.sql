-- uses: sold_lines, dim_geolocation
SELECT (floor(km / 250) * 250)::INTEGER AS band_km, count(*) AS item_lines, avg(km) AS mean_km,
       avg(freight_value) AS mean_freight
FROM (
    SELECT freight_value,
           sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2 AS h,
           2 * 6371 * atan2(sqrt(h), sqrt(abs(1 - h))) AS km
    FROM sold_lines
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN dim_geolocation a ON a.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN dim_geolocation b ON b.zip_code_prefix = customer_zip_code_prefix
)
GROUP BY band_km
