WITH log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
log_copy AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs_copy
),
dates AS (
    SELECT range::DATE AS day FROM range(DATE '2022-01-01', DATE '2022-07-01', INTERVAL 1 DAY)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY side, log_file_name ORDER BY load_ltz) AS ordinal
    FROM (SELECT 'log' AS side, * FROM log UNION ALL SELECT 'copy', * FROM log_copy)
    WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL
)
SELECT day AS snapshotdate, md5(log_file_name) AS dv_hashkey_hub_account,
       max(ordinal) FILTER (side = 'log') AS log_sequence,
       max(ordinal) FILTER (side = 'copy') AS copy_sequence
FROM dates JOIN numbered ON load_ltz::DATE <= day
GROUP BY day, log_file_name
