-- uses: day_ahead_lines
SELECT series_id, zone_code, fetched_on, sett_date, sett_period, da_dmd,
       max(da_dmd) OVER issue AS dmd_pk, da_dmd / nullif(max(da_dmd) OVER issue, 0) AS da_dmd_coeff
FROM day_ahead_lines
WHERE readable
WINDOW issue AS (PARTITION BY series_id, fetched_on, sett_date)
