-- uses: sold_lines
-- The exact figures that the daily order sketches estimate.
SELECT "month", product_category, count(*) AS item_lines, count(DISTINCT order_id) AS orders
FROM (SELECT *, date_trunc('month', purchase)::DATE AS "month" FROM sold_lines)
WHERE purchase IS NOT NULL AND product_known
GROUP BY CUBE ("month", product_category)
HAVING count(*) > 0
