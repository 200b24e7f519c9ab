-- uses: observed_holidays
SELECT o_orderkey, cal_date, name_hol,
       coalesce(id_hol, 0) AS id_hol, (isodow(cal_date) - 1)::INT AS dow,
       dayofyear(cal_date)::INT AS doy, month(cal_date)::INT AS moy
FROM (SELECT o_orderkey, o_orderdate::DATE AS cal_date FROM orders)
LEFT JOIN observed_holidays ON hol_date = cal_date
