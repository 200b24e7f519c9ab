-- uses: training_values
SELECT series_id, col_name AS feature, count(*) AS n_rows,
       CASE WHEN max(v) - min(v) < 1e-9 OR max(label) - min(label) < 1e-9 THEN NULL
            WHEN abs(corr(v, label)) <= 1e-9 THEN 0
            ELSE corr(v, label) END AS pearson
FROM training_values
WHERE col_name <> 'dmd_coeff'
GROUP BY ALL
