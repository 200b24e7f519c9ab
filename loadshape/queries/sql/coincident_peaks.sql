-- uses: demand_upsert, zone_load_shape
WITH peaks AS (
    SELECT zone_code, date_trunc('month', sett_date)::DATE AS month, sett_date, sett_period, round(dmd, 6) AS zone_pk
    FROM zone_load_shape
    QUALIFY row_number() OVER (PARTITION BY zone_code, month ORDER BY zone_pk DESC, sett_date, sett_period) = 1
)
SELECT peaks.zone_code, month, series_id, peaks.sett_date, peaks.sett_period, zone_pk,
       max(dmd) FILTER (own.sett_date = peaks.sett_date AND own.sett_period = peaks.sett_period) AS peak_dmd,
       max(dmd) AS own_pk, peak_dmd / nullif(zone_pk, 0) AS peak_share
FROM demand_upsert AS own
JOIN peaks ON own.zone_code = peaks.zone_code AND date_trunc('month', own.sett_date) = month
WHERE dmd IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
