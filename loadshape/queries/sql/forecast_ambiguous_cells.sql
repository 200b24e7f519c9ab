-- uses: forecast_inputs
SELECT series_id, sett_date, sett_period, count(*) AS n_rows
FROM forecast_inputs
WHERE sett_date BETWEEN DATE '2018-12-21' AND DATE '2019-01-03'
GROUP BY ALL
HAVING count(*) > 1
