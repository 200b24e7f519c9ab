-- uses: demand_upsert
SELECT series_id, sett_date, sett_period, zone_code, dmd,
       max(dmd) OVER one_day AS dmd_pk, dmd / nullif(max(dmd) OVER one_day, 0) AS dmd_coeff
FROM demand_upsert
WINDOW one_day AS (PARTITION BY series_id, sett_date)
