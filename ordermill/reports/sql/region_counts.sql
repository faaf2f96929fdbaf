-- uses: state_regions, state_distribution
SELECT macro_region AS region,
       list_position(['Sudeste', 'Nordeste', 'Sul', 'Centro-Oeste', 'Norte'], macro_region)::INTEGER AS "position",
       sum(records * (entity = 'customers')::INTEGER)::BIGINT AS customers,
       sum(records * (entity = 'sellers')::INTEGER)::BIGINT AS sellers
FROM state_regions LEFT JOIN state_distribution USING (state)
GROUP BY macro_region
