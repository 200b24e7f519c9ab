-- uses: peak_forecast_ingest
SELECT series_id, sett_date, zone_code, fetched_on, date_publ, dmd_pk
FROM peak_forecast_ingest
WHERE dmd_pk IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id, sett_date
    ORDER BY date_publ DESC NULLS LAST, fetched_on DESC, dmd_pk DESC, zone_code DESC NULLS LAST
) = 1
