SELECT *, sett_date IS NOT NULL AND sett_period IS NOT NULL AND da_dmd IS NOT NULL AS readable
FROM (
    SELECT series_id, nullif(zone_code, '') AS zone_code, fetched_on, doc_ref,
           CASE WHEN regexp_full_match(sett_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                THEN try_strptime(trim(sett_date), '%Y-%m-%d')::DATE END AS sett_date,
           CASE WHEN regexp_full_match(sett_period, ' *[0-9]+ *') AND try_cast(sett_period AS INT) BETWEEN 1 AND 50
                THEN try_cast(sett_period AS INT) END AS sett_period,
           CASE WHEN regexp_full_match(quantity, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(quantity AS DOUBLE)) THEN try_cast(quantity AS DOUBLE) END AS da_dmd
    FROM day_ahead_forecast
)
