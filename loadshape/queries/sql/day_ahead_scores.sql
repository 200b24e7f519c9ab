-- uses: day_ahead_pairs
SELECT *, r2 * (1 - mape) AS combo
FROM (
    SELECT series_id, count(*) AS n_rows, avg(abs(e) / nullif(y, 0)) AS mape, count(*) FILTER (y = 0) AS mape_skipped,
           CASE WHEN min(y) < max(y) THEN 1 - avg(e * e) / var_pop(y) WHEN max(abs(e)) = 0 THEN 1 ELSE 0 END AS r2,
           avg(abs(e)) AS mae, avg(e * e) AS mse,
           CASE WHEN min(y) > -1 AND min(p) > -1
                THEN avg(CASE WHEN y > -1 AND p > -1 THEN pow(ln(1 + y) - ln(1 + p), 2) END) END AS msle,
           quantile_cont(abs(e), 0.5) AS medae,
           CASE WHEN min(y) < max(y) THEN 1 - var_pop(e) / var_pop(y) WHEN min(e) = max(e) THEN 1 ELSE 0 END
               AS explained_var
    FROM day_ahead_pairs
    GROUP BY ALL
)
