-- uses: day_ahead_ingest, peak_forecast_ingest, forecast_temperature, observed_holidays
SELECT fetched_on, series_id, type_fct, sett_date, sett_period, tmpc, dmd_pk, da_dmd_coeff, da_dmd, name_hol,
       coalesce(id_hol, 0) AS id_hol, (isodow(sett_date) - 1)::INT AS dow,
       dayofyear(sett_date)::INT AS doy, month(sett_date)::INT AS moy
FROM (
    SELECT *, 'fct_NG' AS type_fct FROM day_ahead_ingest
    UNION ALL BY NAME
    SELECT * EXCLUDE (sett_period), unnest(range(1, 49))::INT AS sett_period, 'fct_predicted' AS type_fct
    FROM peak_forecast_ingest
)
LEFT JOIN forecast_temperature USING (zone_code, fetched_on, sett_date)
LEFT JOIN observed_holidays ON hol_date = sett_date
