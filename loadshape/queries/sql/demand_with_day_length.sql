-- uses: demand_ingest
SELECT *,
       CASE WHEN isodow(sett_date) = 7 AND month(sett_date) = 3 AND month(sett_date + 7) = 4 THEN 46
            WHEN isodow(sett_date) = 7 AND month(sett_date) = 10 AND month(sett_date + 7) = 11 THEN 50
            ELSE 48 END AS n_expected
FROM demand_ingest
