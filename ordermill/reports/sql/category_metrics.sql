-- uses: items_enriched
SELECT coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
       count(*) AS sales_volume, avg(price) AS average_ticket, coalesce(sum(price), 0)::DECIMAL(24, 2) AS sales_value
FROM items_enriched GROUP BY category
