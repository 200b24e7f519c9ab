-- uses: demand_upsert
SELECT *, max(dmd) OVER one_day AS dmd_pk, dmd / nullif(max(dmd) OVER one_day, 0) AS dmd_coeff
FROM (
    SELECT zone_code, sett_date, sett_period, count(*) AS n_series, sum(dmd) AS dmd
    FROM demand_upsert
    WHERE zone_code IS NOT NULL AND dmd IS NOT NULL
    GROUP BY ALL
)
WINDOW one_day AS (PARTITION BY zone_code, sett_date)
