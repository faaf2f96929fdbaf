-- uses: sold_lines
SELECT product_category, count(*) AS sellers, sum(sales)::DECIMAL(24, 2) AS sales_value,
       max(part) AS top_seller_share, sum(part * part) AS herfindahl_index
FROM (
    SELECT product_category, sum(price) AS sales,
           sum(price)::DOUBLE / sum(sum(price)) OVER (PARTITION BY product_category) AS part
    FROM sold_lines WHERE price > 0 AND seller_id IS NOT NULL GROUP BY product_category, seller_id
)
GROUP BY product_category
