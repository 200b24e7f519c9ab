-- uses: demand_ingest, mean_temperature
SELECT series_id, zone_code, sett_date, sett_period, dmd,
       CASE WHEN sett_period > 48 THEN 'no_clock_time'
            WHEN zone_code IN (SELECT zone_code FROM zone_stations) THEN 'no_reading'
            ELSE 'no_station' END AS reason
FROM demand_ingest ANTI JOIN mean_temperature USING (zone_code, sett_date, sett_period)
WHERE sett_date <> DATE '2018-12-20'
