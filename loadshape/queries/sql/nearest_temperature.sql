-- uses: demand_upsert, mean_temperature
SELECT series_id, d.sett_date, d.sett_period, d.zone_code, valid_at,
       date_diff('second', starts, valid_at)::INT AS offset_seconds, tmpc
FROM (SELECT *, sett_date + to_minutes(30 * (sett_period - 1)) AS starts FROM demand_upsert WHERE sett_period <= 48) d
LEFT JOIN mean_temperature m
    ON m.zone_code = d.zone_code AND valid_at BETWEEN starts - INTERVAL 3 HOUR AND starts + INTERVAL 3 HOUR
QUALIFY row_number() OVER (
    PARTITION BY series_id, d.sett_date, d.sett_period ORDER BY abs(offset_seconds), valid_at
) = 1
