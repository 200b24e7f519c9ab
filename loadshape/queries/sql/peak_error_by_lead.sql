-- uses: peak_forecast_ingest, demand_upsert
SELECT (sett_date - fetched_on)::INT AS lead_days, count(*) AS n_rows, avg(y - dmd_pk) AS bias,
       avg(abs(y - dmd_pk)) AS mae, avg(abs(y - dmd_pk) / nullif(y, 0)) AS mape, count(*) FILTER (y = 0) AS mape_skipped
FROM peak_forecast_ingest
JOIN (SELECT series_id, sett_date, max(dmd) AS y FROM demand_upsert GROUP BY ALL) USING (series_id, sett_date)
WHERE y IS NOT NULL AND dmd_pk IS NOT NULL AND sett_date <> DATE '2018-12-20'
GROUP BY ALL
