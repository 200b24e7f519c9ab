-- uses: demand_ingest
SELECT series_id, zone_code, sett_date, sett_period,
       CASE WHEN sett_period <= 48 THEN strftime(sett_date + to_minutes(30 * (sett_period - 1)), '%H:%M') END
           AS start_time,
       dmd, max(dmd) OVER one_day AS dmd_pk, dmd / nullif(max(dmd) OVER one_day, 0) AS dmd_coeff
FROM demand_ingest
WINDOW one_day AS (PARTITION BY series_id, sett_date)
