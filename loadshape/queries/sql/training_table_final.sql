-- uses: mean_temperature, observed_holidays
WITH settled_shape AS (
    SELECT *, max(dmd) OVER one_day AS dmd_pk, dmd / nullif(max(dmd) OVER one_day, 0) AS dmd_coeff
    FROM (SELECT * REPLACE (CASE WHEN isfinite(dmd) THEN dmd END AS dmd) FROM final_demand)
    WHERE sett_period BETWEEN 1 AND 50
    WINDOW one_day AS (PARTITION BY series_id, sett_date)
)
SELECT series_id, zone_code, sett_date, sett_period,
       coalesce(id_hol, 0) AS id_hol, (isodow(sett_date) - 1)::INT AS dow,
       dayofyear(sett_date)::INT AS doy, month(sett_date)::INT AS moy, dmd_pk, tmpc, dmd_coeff
FROM settled_shape
JOIN mean_temperature USING (zone_code, sett_date, sett_period)
LEFT JOIN observed_holidays ON hol_date = sett_date
WHERE dmd_coeff IS NOT NULL AND sett_date <> DATE '2018-12-20'
