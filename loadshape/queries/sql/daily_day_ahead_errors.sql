-- uses: day_ahead_pairs
SELECT series_id, sett_date, count(*) AS n_rows, CASE WHEN abs(avg(e)) <= 1e-9 THEN 0 ELSE avg(e) END AS bias,
       avg(abs(e)) AS mae, avg(abs(e) / nullif(y, 0)) AS mape, count(*) FILTER (y = 0) AS mape_skipped
FROM day_ahead_pairs
GROUP BY ALL
