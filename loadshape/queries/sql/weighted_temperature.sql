-- uses: readings_by_half_hour
SELECT * REPLACE (CASE WHEN abs(tmpc) <= 1e-9 THEN 0 ELSE tmpc END AS tmpc)
FROM (
    SELECT zone_code, sett_date, sett_period, count(*) AS n_stations, sum(weight)::BIGINT AS population,
           sum(weight * tmpc) / nullif(sum(weight), 0) AS tmpc
    FROM (SELECT station, sett_date, sett_period, avg(tmpc) AS tmpc FROM readings_by_half_hour GROUP BY ALL)
    JOIN (
        SELECT station, zone_code, greatest(coalesce(max(population), 0), 0) AS weight FROM zone_stations GROUP BY ALL
    ) USING (station)
    GROUP BY ALL
)
