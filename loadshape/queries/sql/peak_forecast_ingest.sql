SELECT *
FROM (
    SELECT series_id, nullif(id_boundary, '') AS zone_code, fetched_on,
           CASE WHEN regexp_full_match(sett_date, ' *[0-9]{8} *')
                THEN try_strptime(trim(sett_date), '%Y%m%d')::DATE END AS sett_date,
           CASE WHEN regexp_full_match(sett_period, ' *[0-9]+ *') AND try_cast(sett_period AS INT) BETWEEN 1 AND 50
                THEN try_cast(sett_period AS INT) END AS sett_period,
           CASE WHEN regexp_full_match(date_publ, ' *[0-9]{14}([.]0)? *')
                THEN try_strptime(left(trim(date_publ), 14), '%Y%m%d%H%M%S') END AS date_publ,
           CASE WHEN regexp_full_match(dmd_pk, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(dmd_pk AS DOUBLE)) THEN try_cast(dmd_pk AS DOUBLE) END AS dmd_pk
    FROM peak_forecast
    WHERE type_dmd = 'DSN'
)
WHERE sett_date IS NOT NULL
