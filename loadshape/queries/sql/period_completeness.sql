-- uses: demand_with_day_length
SELECT *, n_missing = 0 AND n_surplus = 0 AS complete
FROM (
    SELECT series_id, sett_date, n_expected, count(*) AS n_rows, count(DISTINCT sett_period)::INT AS n_periods,
           (n_expected - count(DISTINCT sett_period) FILTER (sett_period <= n_expected AND dmd IS NOT NULL))::INT
               AS n_missing,
           (count(DISTINCT sett_period) FILTER (sett_period > n_expected))::INT AS n_surplus,
           (count(DISTINCT sett_period) FILTER (n_figures > 1))::INT AS n_conflicts
    FROM (
        SELECT *, count(DISTINCT dmd) OVER (PARTITION BY series_id, sett_date, sett_period) AS n_figures
        FROM demand_with_day_length
    )
    GROUP BY series_id, sett_date, n_expected
)
