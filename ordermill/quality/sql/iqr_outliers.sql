-- uses: line_amounts
-- Quarters and eighths of a cent are exact as doubles.
SELECT column_name, low / 100 AS q1, high / 100 AS q3,
       (low - 1.5 * (high - low)) / 100 AS lower_fence, (high + 1.5 * (high - low)) / 100 AS upper_fence,
       count(*) FILTER (cents < low - 1.5 * (high - low) OR cents > high + 1.5 * (high - low)) AS outlier_count,
       100 * outlier_count / nullif(count(cents), 0) AS outlier_pct
FROM (VALUES ('price'), ('freight_value')) AS listed (column_name)
LEFT JOIN (
    SELECT column_name, quantile_cont(cents, 0.25) AS low, quantile_cont(cents, 0.75) AS high
    FROM line_amounts GROUP BY column_name
) USING (column_name)
LEFT JOIN line_amounts USING (column_name)
GROUP BY column_name, low, high
