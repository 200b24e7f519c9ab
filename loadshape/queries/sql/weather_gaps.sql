-- uses: half_hour_temperature
SELECT zone_code, earlier + INTERVAL 30 MINUTE AS gap_start, starts - INTERVAL 30 MINUTE AS gap_end,
       date_diff('minute', earlier, starts) // 30 - 1 AS n_slots, tmpc_before, tmpc AS tmpc_after
FROM (
    SELECT zone_code, starts, tmpc, lag(starts) OVER in_time AS earlier, lag(tmpc) OVER in_time AS tmpc_before
    FROM (SELECT *, sett_date + to_minutes(30 * (sett_period - 1)) AS starts FROM half_hour_temperature)
    WINDOW in_time AS (PARTITION BY zone_code ORDER BY starts)
)
WHERE starts > earlier + INTERVAL 30 MINUTE
