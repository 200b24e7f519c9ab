-- uses: mean_temperature
SELECT zone_code, sett_date, sett_period, count(*) AS n_times, sum(n_readings)::BIGINT AS n_readings,
       CASE WHEN abs(avg(tmpc)) <= 1e-9 THEN 0 ELSE avg(tmpc) END AS tmpc
FROM mean_temperature
GROUP BY ALL
