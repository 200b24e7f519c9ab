-- uses: training_table
SELECT row_no, series_id, dmd_coeff AS label, unnest(range(8)) AS col_no,
       unnest(['sett_period', 'id_hol', 'dow', 'doy', 'moy', 'dmd_pk', 'tmpc', 'dmd_coeff']) AS col_name,
       unnest([sett_period, id_hol, dow, doy, moy, dmd_pk, tmpc, dmd_coeff]) AS v
FROM (SELECT *, row_number() OVER () AS row_no FROM training_table)
