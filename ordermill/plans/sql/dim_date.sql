-- uses: parsed_orders
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS "date",
       year(d)::SMALLINT AS "year", quarter(d)::SMALLINT AS "quarter", month(d)::SMALLINT AS "month",
       monthname(d) AS month_name, weekofyear(d)::SMALLINT AS "week", day(d)::SMALLINT AS "day",
       (isodow(d) - 1)::SMALLINT AS day_of_week, dayname(d) AS day_name
FROM (
    SELECT unnest(generate_series(min(moment)::DATE, max(moment)::DATE, INTERVAL 1 DAY)) AS d
    FROM (SELECT unnest([purchase, approval, handover, delivery, estimate]) AS moment FROM parsed_orders)
)
