-- uses: profile_columns, exact_duplicates, key_check, date_order_checks, iqr_outliers
SELECT table_name, row_count, columns_with_nulls, null_cells, exact_duplicate_rows, duplicate_key_rows, null_key_rows,
       if(table_name = 'shop_orders', (SELECT sum(violations) FROM date_order_checks), NULL)::BIGINT AS date_violations,
       if(table_name = 'order_items', (SELECT sum(outlier_count) FROM iqr_outliers), NULL)::BIGINT AS outlier_values
FROM exact_duplicates
JOIN key_check USING (table_name)
JOIN (
    SELECT table_name, (count(*) FILTER (null_count > 0))::INTEGER AS columns_with_nulls,
           sum(null_count)::BIGINT AS null_cells
    FROM profile_columns GROUP BY table_name
) USING (table_name)
