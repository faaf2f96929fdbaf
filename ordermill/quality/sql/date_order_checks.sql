-- uses: parsed_orders
SELECT 'purchase_after_approved' AS check_name, count(*) AS rows_compared,
       count(purchase > approval) AS rows_comparable, count(*) FILTER (purchase > approval) AS violations
FROM parsed_orders
UNION ALL
SELECT 'carrier_after_customer', count(*), count(handover > delivery), count(*) FILTER (handover > delivery)
FROM parsed_orders
UNION ALL
SELECT 'purchase_after_carrier', count(*), count(purchase > handover), count(*) FILTER (purchase > handover)
FROM parsed_orders
