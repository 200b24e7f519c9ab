-- uses: peak_forecast_upsert, forecast_temperature, observed_holidays
SELECT series_id, sett_date, fetched_on, unnest(range(1, 49))::INT AS sett_period,
       coalesce(id_hol, 0) AS id_hol, (isodow(sett_date) - 1)::INT AS dow,
       dayofyear(sett_date)::INT AS doy, month(sett_date)::INT AS moy, dmd_pk, tmpc
FROM peak_forecast_upsert
LEFT JOIN forecast_temperature USING (zone_code, fetched_on, sett_date)
LEFT JOIN observed_holidays ON hol_date = sett_date
