-- uses: source_columns, source_cells
SELECT *, sum(data_bytes) OVER (PARTITION BY table_name) / 1048576 AS table_mib,
       sum(data_bytes) OVER () / 1048576 AS total_mib
FROM (
    SELECT table_name, column_name,
           CASE dtype WHEN 'string' THEN coalesce(sum(strlen(cell)), 0) WHEN 'int' THEN 4 * count(cell)
                      ELSE 8 * count(cell) END::BIGINT AS data_bytes
    FROM source_columns LEFT JOIN source_cells USING (table_name, column_name)
    GROUP BY table_name, column_name, dtype
)
