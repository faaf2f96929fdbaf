-- Grows the frequent sets one category at a time, keeping the orders that hold each set.
WITH RECURSIVE bought AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM order_items JOIN products USING (product_id) WHERE product_category_name IS NOT NULL
), singles AS (
    SELECT category, list(order_id) AS holders, (SELECT count(DISTINCT order_id) FROM bought) AS n
    FROM bought GROUP BY category
), grown (members, holders, chance, n) AS (
    SELECT [category], holders, len(holders) / n, n FROM singles
    UNION ALL
    SELECT list_append(members, category), list_intersect(g.holders, s.holders) AS shared,
           chance * len(s.holders) / g.n, g.n
    FROM grown g JOIN singles s ON category > members[-1]
    WHERE len(shared) >= 5 AND len(shared) * 500 >= g.n
)
SELECT array_to_string(members, '|') AS categories, len(members)::INTEGER AS set_size, len(holders) AS orders,
       len(holders) / n AS support, support / chance AS lift
FROM grown WHERE len(members) > 1
