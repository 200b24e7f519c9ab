SELECT *,
       CASE WHEN n_footers = 0 THEN 'no_footer' WHEN n_footers > 1 THEN 'many_footers'
            WHEN n_stated IS NULL THEN 'unreadable' WHEN n_stated <> n_data THEN 'mismatch' ELSE 'ok' END AS status
FROM (
    SELECT file_id, series_id,
           count(*) FILTER (coalesce(record_type, '') NOT IN ('HDR', 'FTR')) AS n_data,
           count(*) FILTER (record_type = 'FTR') AS n_footers,
           max(try_cast(sett_date AS BIGINT))
               FILTER (record_type = 'FTR' AND regexp_full_match(sett_date, ' *[0-9]{1,18} *')) AS n_stated
    FROM demand_history
    GROUP BY ALL
)
