SELECT prefix AS zip_code_prefix, sum(copies)::BIGINT AS source_rows, count(*) FILTER (is_valid) AS points,
       median(y) FILTER (is_valid) AS lat, median(x) FILTER (is_valid) AS lng
FROM (
    SELECT geolocation_zip_code_prefix AS prefix, geolocation_lat AS y, geolocation_lng AS x,
           abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180 AS is_valid, count(*) AS copies
    FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY ALL
)
GROUP BY prefix
