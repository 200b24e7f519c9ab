-- uses: day_ahead_pairs
WITH errors AS (
    SELECT zone_code, abs(e) / y AS v FROM day_ahead_pairs WHERE y <> 0 AND zone_code IS NOT NULL
), boxes AS (
    SELECT zone_code, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75
    FROM errors
    GROUP BY ALL
)
SELECT zone_code, count(*) AS n_rows, q25, q50, q75, min(v) FILTER (inside) AS whisker_low,
       max(v) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, v BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS inside
    FROM errors JOIN boxes USING (zone_code)
)
GROUP BY ALL
