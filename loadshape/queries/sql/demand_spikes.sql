-- uses: demand_upsert
WITH judged AS (
    SELECT *, greatest(abs(lag(dmd) OVER in_turn), abs(lead(dmd) OVER in_turn),
                       quantile_cont(abs(dmd), 0.75) OVER one_day) AS usual_dmd,
           count(*) OVER one_day >= 12 AND usual_dmd > 0 AND dmd > 2 * usual_dmd AS is_spike
    FROM demand_upsert
    WHERE dmd IS NOT NULL
    WINDOW one_day AS (PARTITION BY series_id, sett_date),
           in_turn AS (PARTITION BY series_id, sett_date ORDER BY sett_period)
), peaks AS (
    SELECT series_id, sett_date, max(dmd) AS dmd_pk, max(dmd) FILTER (NOT is_spike) AS clean_pk FROM judged GROUP BY ALL
)
SELECT series_id, sett_date, sett_period, dmd, usual_dmd, dmd_pk, clean_pk
FROM judged JOIN peaks USING (series_id, sett_date)
WHERE is_spike
