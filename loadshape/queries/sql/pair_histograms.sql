-- uses: training_values
WITH binned AS MATERIALIZED (
    SELECT row_no, col_no, col_name, min(v) OVER (PARTITION BY col_no) AS lo, max(v) OVER (PARTITION BY col_no) AS hi,
           CASE WHEN hi = lo THEN 0 ELSE least(floor(10 * (v - lo) / (hi - lo) + 1e-9), 9) END::INT AS bin
    FROM training_values
)
SELECT x.col_name AS x_name, y.col_name AS y_name, x.bin AS x_bin, y.bin AS y_bin, count(*) AS n_rows
FROM binned x JOIN binned y ON x.row_no = y.row_no AND x.col_no <= y.col_no
GROUP BY ALL
