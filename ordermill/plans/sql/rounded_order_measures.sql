-- uses: parsed_orders
-- Day counts to four places and mean scores to two, rounded half away from zero in integer arithmetic.
SELECT order_id,
       (sign(delivery_seconds) * ((abs(delivery_seconds) * 10000 + 43200) // 86400) * 0.0001)::DECIMAL(12, 4)
           AS delivery_days,
       (sign(estimated_seconds) * ((abs(estimated_seconds) * 10000 + 43200) // 86400) * 0.0001)::DECIMAL(12, 4)
           AS estimated_days,
       (sign(total) * ((abs(total) * 200 + scores) // (2 * scores)) * 0.01)::DECIMAL(12, 2) AS review_score_average
FROM parsed_orders
FULL JOIN (
    SELECT order_id, sum(review_score)::BIGINT AS total, count(*) AS scores
    FROM order_reviews WHERE review_score IS NOT NULL GROUP BY order_id
) USING (order_id)
