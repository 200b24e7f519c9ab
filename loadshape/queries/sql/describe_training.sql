-- uses: training_values
SELECT col_name, count(*) AS n_rows, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS lowest,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS highest
FROM training_values
GROUP BY ALL
