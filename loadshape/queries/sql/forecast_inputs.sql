-- uses: forecast_features
SELECT * EXCLUDE (fetched_on)
FROM forecast_features
WHERE fetched_on = DATE '2018-12-20'
