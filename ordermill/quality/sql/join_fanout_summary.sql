-- uses: join_fanout
SELECT count(*) AS orders, coalesce(sum(cartesian_rows - item_rows), 0)::BIGINT AS surplus_rows,
       coalesce(sum(cartesian_rows), 0)::BIGINT AS resulting_rows
FROM join_fanout WHERE item_rows > 1 AND payment_rows > 1
