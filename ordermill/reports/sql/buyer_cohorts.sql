-- uses: parsed_orders
WITH purchases AS (
    SELECT customer_unique_id AS buyer, date_trunc('month', purchase)::DATE AS bought_in,
           date_trunc('month', min(purchase) OVER (PARTITION BY customer_unique_id))::DATE AS cohort_month
    FROM parsed_orders JOIN customers USING (customer_id)
    WHERE purchase IS NOT NULL AND customer_unique_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, bought_in)::INTEGER AS months_since, count(*) AS orders,
       count(DISTINCT buyer) AS active_buyers, cohort_buyers,
       100 * count(DISTINCT buyer) / cohort_buyers AS retention_pct
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT buyer) AS cohort_buyers FROM purchases GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_buyers
