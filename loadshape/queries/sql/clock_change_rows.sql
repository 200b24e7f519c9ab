-- uses: load_shape
SELECT series_id, sett_date, sett_period, dmd, dmd_pk, coalesce(dmd = dmd_pk, FALSE) AS sets_peak,
       isodow(sett_date) = 7 AND month(sett_date) = 10 AND month(sett_date + 7) = 11 AS on_long_day
FROM load_shape
WHERE sett_period IN (49, 50)
