-- uses: day_ahead_ingest, demand_upsert
SELECT series_id, f.zone_code, sett_date, sett_period, dmd AS y, da_dmd AS p, dmd - da_dmd AS e
FROM day_ahead_ingest f JOIN demand_upsert USING (series_id, sett_date, sett_period)
WHERE dmd IS NOT NULL
