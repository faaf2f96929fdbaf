-- uses: category_metrics
SELECT *
FROM (
    SELECT 'volume' AS ranking, row_number() OVER (ORDER BY sales_volume DESC, category)::INTEGER AS "position", *
    FROM category_metrics
    UNION ALL
    SELECT 'ticket', row_number() OVER (ORDER BY average_ticket DESC, category)::INTEGER, *
    FROM category_metrics WHERE average_ticket IS NOT NULL
)
WHERE "position" <= 10
