-- uses: forecast_temperature, half_hour_temperature
SELECT (sett_date - fetched_on)::INT AS lead_days, count(*) AS n_rows, avg(y - tmpc) AS bias,
       avg(abs(y - tmpc)) AS mae, avg(pow(y - tmpc, 2)) AS mse
FROM forecast_temperature
JOIN (
    SELECT zone_code, sett_date, avg(tmpc) AS y FROM half_hour_temperature GROUP BY ALL HAVING count(*) = 48
) USING (zone_code, sett_date)
WHERE tmpc IS NOT NULL
GROUP BY ALL
