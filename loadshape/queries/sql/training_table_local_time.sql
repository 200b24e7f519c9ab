-- uses: current_shape, half_hour_temperature, observed_holidays
WITH timed AS (
    SELECT *,
           timezone('UTC', timezone('Europe/London', sett_date::TIMESTAMP)) + to_minutes(30 * (sett_period - 1))
               AS start_utc,
           timezone('UTC', timezone('Europe/London', (sett_date + 1)::TIMESTAMP)) AS next_midnight
    FROM current_shape
), temperatures AS (
    SELECT zone_code, sett_date + to_minutes(30 * (sett_period - 1)) AS start_utc, tmpc FROM half_hour_temperature
)
SELECT series_id, zone_code, sett_date, sett_period,
       coalesce(id_hol, 0) AS id_hol, (isodow(sett_date) - 1)::INT AS dow,
       dayofyear(sett_date)::INT AS doy, month(sett_date)::INT AS moy, dmd_pk, tmpc, dmd_coeff, start_utc
FROM timed
JOIN temperatures USING (zone_code, start_utc)
LEFT JOIN observed_holidays ON hol_date = sett_date
WHERE dmd_coeff IS NOT NULL AND sett_date <> DATE '2018-12-20' AND start_utc < next_midnight
