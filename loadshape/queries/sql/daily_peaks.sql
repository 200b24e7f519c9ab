-- uses: demand_with_day_length
SELECT series_id, sett_date, dmd_pk, min(sett_period) FILTER (dmd = dmd_pk) AS peak_period,
       (count(DISTINCT sett_period) FILTER (dmd IS NOT NULL))::INT AS n_periods,
       count(DISTINCT sett_period) FILTER (dmd IS NOT NULL AND sett_period <= n_expected) = n_expected AS day_closed
FROM (SELECT *, max(dmd) OVER (PARTITION BY series_id, sett_date) AS dmd_pk FROM demand_with_day_length)
GROUP BY series_id, sett_date, dmd_pk, n_expected
