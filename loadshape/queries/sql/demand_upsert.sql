-- uses: demand_ingest
SELECT series_id, sett_date, sett_period, zone_code, date_publ, dmd
FROM demand_ingest
QUALIFY row_number() OVER (
    PARTITION BY series_id, sett_date, sett_period
    ORDER BY date_publ DESC NULLS LAST, dmd DESC NULLS LAST, zone_code DESC NULLS LAST
) = 1
