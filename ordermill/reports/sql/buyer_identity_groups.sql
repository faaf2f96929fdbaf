WITH RECURSIVE links AS (
    SELECT customer_id, customer_unique_id AS buyer FROM customers
    UNION ALL SELECT customer_id, customer_unique_id FROM customer_feed
), merges AS (
    SELECT DISTINCT a.buyer, b.buyer AS other FROM links a JOIN links b USING (customer_id) WHERE a.buyer != b.buyer
), reach (buyer, customer_id) AS (
    SELECT buyer, min(customer_id) FROM links WHERE buyer IS NOT NULL GROUP BY buyer
    UNION
    SELECT other, customer_id FROM reach JOIN merges USING (buyer)
), members AS (
    SELECT links.customer_id, coalesce(min(reach.customer_id), links.customer_id) AS group_id
    FROM links LEFT JOIN reach USING (buyer) GROUP BY links.customer_id
)
SELECT customer_id, group_id, group_customers, group_buyer_ids
FROM members
JOIN (
    SELECT group_id, count(DISTINCT customer_id) AS group_customers, count(DISTINCT buyer) AS group_buyer_ids
    FROM members JOIN links USING (customer_id) GROUP BY group_id
) USING (group_id)
