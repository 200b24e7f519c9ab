-- uses: demand_ingest, weather_ingest, peak_forecast_ingest, day_ahead_lines
WITH accounted (feed, outcome) AS (
    SELECT 'demand_history', 'kept' FROM demand_ingest
    UNION ALL SELECT 'demand_history', 'control' FROM demand_history WHERE record_type IN ('HDR', 'FTR')
    UNION ALL SELECT 'demand_history', 'other_type' FROM demand_history WHERE record_type = 'ITSDO'
    UNION ALL SELECT 'peak_forecast', 'kept' FROM peak_forecast_ingest
    UNION ALL SELECT 'peak_forecast', 'control' FROM peak_forecast WHERE type_dmd IN ('HDR', 'FTR')
    UNION ALL SELECT 'peak_forecast', 'other_type' FROM peak_forecast
              WHERE coalesce(type_dmd, '') NOT IN ('HDR', 'FTR', 'DSN')
    UNION ALL SELECT 'day_ahead_forecast', 'kept' FROM day_ahead_lines WHERE readable
    UNION ALL SELECT 'day_ahead_forecast', 'control' FROM day_ahead_lines
              WHERE NOT readable AND (starts_with(doc_ref, '*') OR doc_ref = '<EOF>')
    UNION ALL SELECT 'weather_history', 'kept' FROM weather_ingest
    UNION ALL SELECT 'weather_history', 'unlisted' FROM weather_history ANTI JOIN zone_stations USING (station)
    UNION ALL SELECT 'weather_forecast', 'kept' FROM weather_forecast SEMI JOIN zone_cities USING (city)
              WHERE len([d FOR d IN daily IF regexp_full_match(d.fct_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                                             AND try_cast(d.fct_date AS DATE) IS NOT NULL]) > 0
    UNION ALL SELECT 'weather_forecast', 'unlisted' FROM weather_forecast ANTI JOIN zone_cities USING (city)
), sizes (feed, n_rows) AS (
    SELECT 'demand_history', count(*) FROM demand_history
    UNION ALL SELECT 'peak_forecast', count(*) FROM peak_forecast
    UNION ALL SELECT 'day_ahead_forecast', count(*) FROM day_ahead_forecast
    UNION ALL SELECT 'weather_history', count(*) FROM weather_history
    UNION ALL SELECT 'weather_forecast', count(*) FROM weather_forecast
)
SELECT *
FROM (
    SELECT feed, outcome, count(*) AS n_rows FROM accounted GROUP BY ALL
    UNION ALL
    SELECT feed, 'rejected', n_rows - (SELECT count(*) FROM accounted WHERE accounted.feed = sizes.feed) FROM sizes
)
WHERE n_rows > 0
