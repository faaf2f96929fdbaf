-- uses: parsed_orders
WITH durations AS (
    SELECT unnest(['delivery_days', 'estimated_days']) AS measure, unnest([delivery_seconds, estimated_seconds]) AS s
    FROM parsed_orders WHERE delivery_seconds + estimated_seconds IS NOT NULL
), bins AS (
    SELECT measure, min(s) - if(min(s) = max(s), 43200, 0) AS lo, max(s) + if(min(s) = max(s), 43200, 0) AS hi,
           unnest(generate_series(1, 60))::INTEGER AS bin
    FROM durations GROUP BY measure
)
SELECT measure, bin, (lo + (hi - lo) * (bin - 1) / 60) / 86400 AS bin_start,
       (lo + (hi - lo) * bin / 60) / 86400 AS bin_end,
       count(*) FILTER ((s - lo) * 60 >= (hi - lo) * (bin - 1) AND ((s - lo) * 60 < (hi - lo) * bin OR bin = 60))
           AS orders,
       orders / count(*) / ((hi - lo) / 60 / 86400) AS density
FROM bins JOIN durations USING (measure)
GROUP BY measure, bin, lo, hi
