-- uses: line_amounts
WITH logs AS (
    SELECT column_name, ln(1 + amount) AS y FROM line_amounts WHERE amount > -1
), bins AS (
    SELECT column_name, min(y) - if(min(y) = max(y), 0.5, 0) AS lo, max(y) + if(min(y) = max(y), 0.5, 0) AS hi,
           unnest(generate_series(1, 60))::INTEGER AS bin
    FROM logs GROUP BY column_name
), edges AS (
    SELECT column_name, bin, lo + (hi - lo) * (bin - 1) / 60 AS bin_start, lo + (hi - lo) * bin / 60 AS bin_end
    FROM bins
)
SELECT edges.*, count(*) FILTER (y >= bin_start AND (y < bin_end OR bin = 60)) AS value_count
FROM edges JOIN logs USING (column_name)
GROUP BY ALL
