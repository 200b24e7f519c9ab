-- uses: demand_upsert, demand_with_day_length
WITH days AS (
    SELECT DISTINCT series_id, sett_date, n_expected FROM demand_with_day_length WHERE sett_date < DATE '2018-12-20'
), slots AS (
    SELECT * FROM (SELECT *, unnest(generate_series(1, n_expected))::INT AS sett_period FROM days)
    LEFT JOIN demand_upsert USING (series_id, sett_date, sett_period)
), ends AS (
    SELECT *, last_value(dmd IGNORE NULLS) OVER behind AS from_dmd, first_value(dmd IGNORE NULLS) OVER ahead AS to_dmd,
           max(sett_period) FILTER (dmd IS NOT NULL) OVER behind AS from_period,
           min(sett_period) FILTER (dmd IS NOT NULL) OVER ahead AS to_period
    FROM slots
    WINDOW behind AS (PARTITION BY series_id, sett_date ORDER BY sett_period),
           ahead AS (PARTITION BY series_id, sett_date ORDER BY sett_period ROWS BETWEEN CURRENT ROW AND 50 FOLLOWING)
), lines AS (
    SELECT *, CASE WHEN to_period - from_period BETWEEN 2 AND 5
                   THEN from_dmd + (to_dmd - from_dmd) * ((sett_period - from_period) / (to_period - from_period))
              END AS line
    FROM ends
)
SELECT own.series_id, own.sett_date, own.sett_period, coalesce(own.dmd, own.line, earlier.dmd) AS dmd,
       CASE WHEN own.dmd IS NOT NULL THEN 'metered' WHEN own.line IS NOT NULL THEN 'interpolated'
            WHEN earlier.dmd IS NOT NULL THEN 'week_before' ELSE 'unknown' END AS origin
FROM lines AS own
LEFT JOIN (SELECT * FROM slots WHERE n_expected = 48) AS earlier
    ON earlier.series_id = own.series_id AND earlier.sett_date + 7 = own.sett_date
    AND earlier.sett_period = own.sett_period AND earlier.n_expected = own.n_expected
