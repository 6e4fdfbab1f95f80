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
daily AS (
    SELECT dv_hashkey_hub_account, load_ltz, snapshotdate FROM pit
    UNION ALL SELECT md5(log_file_name), load_ltz, DATE '2022-06-30' FROM fitting
),
grains AS (
    SELECT 'daily' AS grain, * FROM daily
    UNION ALL SELECT 'weekly', * FROM daily
    WHERE snapshotdate IN (SELECT day FROM calendar WHERE dayofweek(day) = 0)
    UNION ALL SELECT 'monthly', * FROM daily
    WHERE snapshotdate IN (SELECT day FROM calendar WHERE day = last_day(day))
    UNION ALL SELECT 'current', * FROM daily WHERE snapshotdate = (SELECT max(snapshotdate) FROM daily)
)
SELECT grain, snapshotdate, count(*) AS record_count,
       count(DISTINCT dv_hashkey_hub_account) AS entity_count, max(load_ltz) AS last_load_ltz
FROM grains GROUP BY ALL
