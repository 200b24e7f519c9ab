-- uses: describe_training
SELECT col_name, unnest(['n_rows', 'mean', 'std', 'lowest', 'q25', 'q50', 'q75', 'highest']) AS statistic,
       unnest([n_rows, mean, std, lowest, q25, q50, q75, highest]) AS value
FROM describe_training
