SELECT *
FROM final_demand
WHERE sett_date IS NOT NULL AND sett_period BETWEEN 1 AND 50 AND isfinite(dmd)
QUALIFY row_number() OVER (
    PARTITION BY series_id, sett_date, sett_period
    ORDER BY date_publ DESC NULLS LAST, dmd DESC NULLS LAST, zone_code DESC NULLS LAST
) = 1
