WITH log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
fitting AS (SELECT * FROM log WHERE coalesce(length(log_file_name), 0) <= 100),
pit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM pit_daily
),
calendar AS (
    SELECT range::DATE AS day FROM range(DATE '2022-01-01', DATE '2022-07-01', INTERVAL 1 DAY)
),
requested AS (SELECT unnest([DATE '2022-01-16', DATE '2022-03-13']) AS day),
written AS (
    SELECT day, 'rebuilt' AS refresh_action FROM requested
    UNION ALL
    SELECT day, 'built' FROM calendar ANTI JOIN requested USING (day) ANTI JOIN pit ON snapshotdate = day
    WHERE dayofweek(day) = 0 OR day = last_day(day)
),
refreshed AS (
    SELECT snapshotdate, 'kept' AS refresh_action, dv_hashkey_hub_account, load_ltz
    FROM pit ANTI JOIN requested ON snapshotdate = day
    UNION ALL
    SELECT day, refresh_action, md5(log_file_name), load_ltz
    FROM written JOIN fitting ON load_ltz::DATE <= day
)
SELECT snapshotdate, refresh_action, count(*) AS record_count,
       count(DISTINCT dv_hashkey_hub_account) AS entity_count, max(load_ltz) AS last_load_ltz
FROM refreshed GROUP BY ALL
