-- uses: weather_ingest
SELECT station, valid_at, tmpc, rounded::DATE AS sett_date,
       (2 * hour(rounded) + minute(rounded) // 30 + 1)::INT AS sett_period
FROM (
    SELECT *, 60 * minute(valid_at) + second(valid_at) AS past,
           date_trunc('hour', valid_at) + to_minutes(CASE WHEN past <= 900 THEN 0 WHEN past < 2700 THEN 30 ELSE 60 END)
               AS rounded
    FROM weather_ingest
)
