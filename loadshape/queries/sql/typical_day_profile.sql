-- uses: load_shape, observed_holidays
SELECT zone_code, month(sett_date)::INT AS moy,
       CASE WHEN id_hol > 0 THEN 'holiday' WHEN isodow(sett_date) >= 6 THEN 'weekend' ELSE 'workday' END AS day_type,
       sett_period, count(*) AS n_rows, avg(dmd_coeff) AS mean_coeff, quantile_cont(dmd_coeff, 0.5) AS median_coeff
FROM load_shape
LEFT JOIN observed_holidays ON hol_date = sett_date
WHERE zone_code IS NOT NULL AND dmd_coeff IS NOT NULL AND sett_period <= 48 AND sett_date <> DATE '2018-12-20'
GROUP BY ALL
