-- uses: items_per_order, reviews_by_order
SELECT real_item_count, count(*) AS orders, avg(review_score_average) AS average_review_score
FROM items_per_order LEFT JOIN reviews_by_order USING (order_id)
GROUP BY real_item_count HAVING count(*) >= 20
