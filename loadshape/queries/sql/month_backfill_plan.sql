-- uses: demand_ingest
WITH due AS (
    SELECT series_id, unnest(generate_series(DATE '2017-01-01', DATE '2018-12-20', INTERVAL 1 DAY))::DATE AS sett_date
    FROM (SELECT DISTINCT series_id FROM demand_history)
), present AS (
    SELECT DISTINCT series_id, sett_date, TRUE AS found FROM demand_ingest WHERE dmd IS NOT NULL
)
SELECT series_id, date_trunc('month', sett_date)::DATE AS from_date, last_day(sett_date) AS to_date,
       count(*)::INT AS days_due, count(found)::INT AS days_present, count(found) < count(*) AS refetch
FROM due LEFT JOIN present USING (series_id, sett_date)
GROUP BY ALL
