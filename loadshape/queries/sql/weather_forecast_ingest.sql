SELECT *
FROM (
    SELECT city, fetched_on,
           CASE WHEN regexp_full_match(d.fct_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                THEN try_strptime(trim(d.fct_date), '%Y-%m-%d')::DATE END AS fct_date,
           CASE WHEN isfinite(d.mean_temp) THEN d.mean_temp END AS mean_temp,
           CASE WHEN isfinite(d.max_temp) THEN d.max_temp END AS max_temp,
           CASE WHEN isfinite(d.min_temp) THEN d.min_temp END AS min_temp,
           CASE WHEN isfinite(d.precip) THEN d.precip END AS precip
    FROM (SELECT city, fetched_on, unnest(daily) AS d FROM weather_forecast)
    WHERE city IN (SELECT city FROM zone_cities)
)
WHERE fct_date IS NOT NULL
