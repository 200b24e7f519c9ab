-- uses: demand_upsert, current_settled_demand
SELECT series_id, sett_date, sett_period, f.zone_code, f.dmd, 'final' AS origin,
       i.dmd AS initial_dmd, f.dmd - i.dmd AS revision
FROM current_settled_demand f LEFT JOIN demand_upsert i USING (series_id, sett_date, sett_period)
UNION ALL
SELECT series_id, sett_date, sett_period, zone_code, dmd, 'initial', dmd, NULL
FROM demand_upsert ANTI JOIN current_settled_demand USING (series_id, sett_date, sett_period)
