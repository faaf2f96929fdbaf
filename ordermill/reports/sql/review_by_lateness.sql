-- uses: parsed_orders, reviews_by_order
SELECT ceil(date_diff('second', estimate, delivery) / 86400)::INTEGER AS days_late, count(*) AS orders,
       count(review_score_average) AS reviewed_orders, avg(review_score_average) AS average_review_score
FROM parsed_orders LEFT JOIN reviews_by_order USING (order_id)
GROUP BY days_late
