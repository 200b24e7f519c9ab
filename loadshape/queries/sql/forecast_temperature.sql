-- uses: weather_forecast_ingest
SELECT zone_code, fetched_on, sett_date, n_values,
       CASE WHEN abs(plain) <= 1e-9 THEN 0 ELSE plain END AS tmpc,
       CASE WHEN abs(weighted) <= 1e-9 THEN 0 ELSE weighted END AS tmpc_weighted
FROM (
    SELECT zone_code, fetched_on, fct_date AS sett_date, count(mean_temp) AS n_values, avg(mean_temp) AS plain,
           sum(mean_temp * weight) FILTER (weight > 0) / sum(weight) FILTER (weight > 0 AND mean_temp IS NOT NULL)
               AS weighted
    FROM weather_forecast_ingest
    JOIN (SELECT city, zone_code, max(population) AS weight FROM zone_cities GROUP BY ALL) USING (city)
    GROUP BY ALL
)
