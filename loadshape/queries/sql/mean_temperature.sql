-- uses: readings_by_half_hour
SELECT zone_code, valid_at, sett_date, sett_period, count(*) AS n_readings,
       CASE WHEN abs(avg(tmpc)) <= 1e-9 THEN 0 ELSE avg(tmpc) END AS tmpc
FROM readings_by_half_hour JOIN (SELECT DISTINCT station, zone_code FROM zone_stations) USING (station)
GROUP BY ALL
