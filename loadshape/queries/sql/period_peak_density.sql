-- uses: training_table
SELECT sett_period, peak_bin, lo + peak_bin * (hi - lo) / 50 AS bin_from,
       lo + (peak_bin + 1) * (hi - lo) / 50 AS bin_to, count(*) AS n_rows
FROM (
    SELECT sett_period, min(dmd_pk) OVER () AS lo, max(dmd_pk) OVER () AS hi,
           CASE WHEN hi = lo THEN 0 ELSE least(floor(50 * (dmd_pk - lo) / (hi - lo) + 1e-9), 49) END::INT AS peak_bin
    FROM training_table
)
GROUP BY ALL
