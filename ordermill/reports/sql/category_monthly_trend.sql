-- uses: sold_lines
WITH sold AS (
    SELECT product_category, date_trunc('month', purchase)::DATE AS "month", sum(price) AS sales
    FROM sold_lines WHERE purchase IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT product_category, "month", coalesce(sales, 0)::DECIMAL(24, 2) AS sales_value
    FROM (
        SELECT DISTINCT product_category,
               unnest((SELECT generate_series(min(s.month), max(s.month), INTERVAL 1 MONTH) FROM sold s))::DATE
                   AS "month"
        FROM sold
    )
    LEFT JOIN sold USING (product_category, "month")
)
SELECT g.*, m.sales_value AS previous_month_value, y.sales_value AS previous_year_value,
       (sum(g.sales_value) OVER (PARTITION BY g.product_category, year(g.month) ORDER BY g.month))::DECIMAL(24, 2)
           AS year_to_date,
       g.sales_value::DOUBLE / nullif(sum(g.sales_value) OVER (PARTITION BY g.month), 0)::DOUBLE AS month_share
FROM grid g
LEFT JOIN grid m ON m.product_category = g.product_category AND m.month = g.month - INTERVAL 1 MONTH
LEFT JOIN grid y ON y.product_category = g.product_category AND y.month = g.month - INTERVAL 1 YEAR
