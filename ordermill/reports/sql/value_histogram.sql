-- uses: line_amounts
WITH bins AS (
    SELECT column_name, min(cents) - if(min(cents) = max(cents), 50, 0) AS lo,
           max(cents) + if(min(cents) = max(cents), 50, 0) AS hi, unnest(generate_series(1, 60))::INTEGER AS bin
    FROM line_amounts GROUP BY column_name
)
SELECT column_name, bin, (lo + (hi - lo) * (bin - 1) / 60) / 100 AS bin_start,
       (lo + (hi - lo) * bin / 60) / 100 AS bin_end,
       count(*) FILTER ((cents - lo) * 60 >= (hi - lo) * (bin - 1)
                        AND ((cents - lo) * 60 < (hi - lo) * bin OR bin = 60)) AS value_count
FROM bins JOIN line_amounts USING (column_name)
GROUP BY column_name, bin, lo, hi
