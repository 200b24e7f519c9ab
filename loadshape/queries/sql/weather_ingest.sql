SELECT *
FROM (
    SELECT station,
           CASE WHEN regexp_full_match(valid_at, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})? *')
                THEN try_strptime(trim(valid_at), ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) END AS valid_at,
           CASE WHEN regexp_full_match(lon, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(lon AS DOUBLE)) THEN try_cast(lon AS DOUBLE) END AS lon,
           CASE WHEN regexp_full_match(lat, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(lat AS DOUBLE)) THEN try_cast(lat AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(tmpc, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(tmpc AS DOUBLE)) THEN try_cast(tmpc AS DOUBLE) END AS tmpc
    FROM weather_history
    WHERE station IN (SELECT station FROM zone_stations)
)
WHERE valid_at IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND tmpc IS NOT NULL
