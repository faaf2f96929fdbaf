-- uses: items_enriched
SELECT seller_state,
       avg(freight_value) FILTER (customer_region = 'Sudeste') AS sudeste,
       avg(freight_value) FILTER (customer_region = 'Nordeste') AS nordeste,
       avg(freight_value) FILTER (customer_region = 'Sul') AS sul,
       avg(freight_value) FILTER (customer_region = 'Centro-Oeste') AS centro_oeste,
       avg(freight_value) FILTER (customer_region = 'Norte') AS norte
FROM items_enriched
WHERE freight_value IS NOT NULL AND seller_state IS NOT NULL AND customer_region IS NOT NULL
GROUP BY seller_state
