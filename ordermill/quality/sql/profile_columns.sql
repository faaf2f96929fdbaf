-- uses: source_columns, source_cells
SELECT table_name, column_name, dtype, coalesce(n, 0) AS row_count, coalesce(n - filled, 0) AS null_count,
       100 * (n - filled) / n AS null_pct, coalesce(kinds, 0) AS unique_count
FROM source_columns
LEFT JOIN (
    SELECT table_name, column_name, count(*) AS n, count(cell) AS filled, count(DISTINCT [cell]) AS kinds
    FROM source_cells GROUP BY ALL
) USING (table_name, column_name)
