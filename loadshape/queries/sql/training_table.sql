-- uses: load_shape, mean_temperature, observed_holidays
SELECT series_id, zone_code, sett_date, sett_period,
       coalesce(id_hol, 0) AS id_hol, (isodow(sett_date) - 1)::INT AS dow,
       dayofyear(sett_date)::INT AS doy, month(sett_date)::INT AS moy, dmd_pk, tmpc, dmd_coeff
FROM load_shape
JOIN mean_temperature USING (zone_code, sett_date, sett_period)
LEFT JOIN observed_holidays ON hol_date = sett_date
WHERE dmd_coeff IS NOT NULL AND sett_date <> DATE '2018-12-20'
