-- uses: parsed_orders, dim_date
WITH backlog AS (
    SELECT d.date, count(*) AS open_orders, count(*) FILTER (estimate::DATE <= d.date) AS overdue_orders
    FROM dim_date d
    JOIN parsed_orders ON purchase::DATE <= d.date AND coalesce(delivery::DATE, 'infinity') > d.date
    WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
    GROUP BY d.date
)
SELECT d.date,
       (SELECT count(*) FROM parsed_orders WHERE purchase::DATE = d.date) AS purchased,
       (SELECT count(*) FROM parsed_orders WHERE approval::DATE = d.date) AS approved,
       (SELECT count(*) FROM parsed_orders WHERE handover::DATE = d.date) AS handed_over,
       (SELECT count(*) FROM parsed_orders WHERE delivery::DATE = d.date) AS delivered,
       (SELECT count(*) FROM parsed_orders WHERE estimate::DATE = d.date) AS due,
       coalesce(open_orders, 0) AS open_orders, coalesce(overdue_orders, 0) AS overdue_orders
FROM dim_date d LEFT JOIN backlog ON backlog.date = d.date
