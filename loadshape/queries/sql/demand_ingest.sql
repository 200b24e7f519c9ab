SELECT *
FROM (
    SELECT file_id, series_id, nullif(record_type, '') AS record_type,
           CASE WHEN regexp_full_match(sett_date, ' *[0-9]{8} *')
                THEN try_strptime(trim(sett_date), '%Y%m%d')::DATE END AS sett_date,
           CASE WHEN regexp_full_match(sett_period, ' *[0-9]+ *') AND try_cast(sett_period AS INT) BETWEEN 1 AND 50
                THEN try_cast(sett_period AS INT) END AS sett_period,
           nullif(zone_code, '') AS zone_code,
           CASE WHEN regexp_full_match(date_publ, ' *[0-9]{14}([.]0)? *')
                THEN try_strptime(left(trim(date_publ), 14), '%Y%m%d%H%M%S') END AS date_publ,
           CASE WHEN regexp_full_match(dmd, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(dmd AS DOUBLE)) THEN try_cast(dmd AS DOUBLE) END AS dmd
    FROM demand_history
    WHERE coalesce(record_type, '') NOT IN ('HDR', 'FTR', 'ITSDO')
)
WHERE sett_date IS NOT NULL AND sett_period IS NOT NULL
