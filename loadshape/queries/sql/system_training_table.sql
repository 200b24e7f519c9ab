-- uses: demand_upsert, readings_by_half_hour, observed_holidays
WITH sums AS (
    SELECT sett_date, sett_period, count(*) AS n_series, sum(dmd) AS dmd,
           max(sum(dmd)) OVER (PARTITION BY sett_date) AS dmd_pk
    FROM demand_upsert
    WHERE dmd IS NOT NULL
    GROUP BY sett_date, sett_period
), temperatures AS (
    SELECT sett_date, sett_period, CASE WHEN abs(avg(tmpc)) <= 1e-9 THEN 0 ELSE avg(tmpc) END AS tmpc
    FROM (SELECT valid_at, sett_date, sett_period, avg(tmpc) AS tmpc FROM readings_by_half_hour GROUP BY ALL)
    GROUP BY ALL
)
SELECT sett_date, sett_period, n_series, dmd,
       coalesce(id_hol, 0) AS id_hol, (isodow(sett_date) - 1)::INT AS dow,
       dayofyear(sett_date)::INT AS doy, month(sett_date)::INT AS moy, dmd_pk, tmpc, dmd / dmd_pk AS dmd_coeff
FROM sums
JOIN temperatures USING (sett_date, sett_period)
LEFT JOIN observed_holidays ON hol_date = sett_date
WHERE dmd_pk <> 0 AND sett_date <> DATE '2018-12-20'
