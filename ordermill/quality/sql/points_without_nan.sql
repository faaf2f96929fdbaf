SELECT geolocation_zip_code_prefix AS prefix, if(isnan(geolocation_lat), NULL, geolocation_lat) AS lat,
       if(isnan(geolocation_lng), NULL, geolocation_lng) AS lng
FROM geolocation
