-- uses: observed_holidays
SELECT *
FROM observed_holidays
WHERE hol_date BETWEEN (SELECT min(o_orderdate)::DATE FROM orders) AND DATE '2019-01-03'
