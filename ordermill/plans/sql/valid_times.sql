-- Every time text in the tables that is valid, which it is if printing the parsed time gives the text back.
SELECT written, moment
FROM (
    SELECT written, try_strptime(written, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS moment
    FROM (
        SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                       order_delivered_customer_date, order_estimated_delivery_date]) AS written
        FROM shop_orders
        UNION SELECT unnest([order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date])
        FROM order_feed
        UNION SELECT shipping_limit_date FROM order_items
        UNION SELECT review_creation_date FROM order_reviews
    )
)
WHERE year(moment) > 0 AND written IN (strftime(moment, '%Y-%m-%d %H:%M:%S'), strftime(moment, '%Y-%m-%d'))
