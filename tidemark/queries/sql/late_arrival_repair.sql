WITH log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
inbox AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM log_inbox
),
dates AS (
    SELECT range::DATE AS day FROM range(DATE '2022-01-01', DATE '2022-07-01', INTERVAL 1 DAY)
),
old_pit AS (
    SELECT day AS snapshotdate, md5(log_file_name) AS dv_hashkey_hub_account, log_file_name,
           load_ltz, log_file_row_id
    FROM dates JOIN log ON load_ltz::DATE <= day
    WHERE log_file_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, log_file_name
                               ORDER BY load_ltz DESC, log_file_row_id DESC NULLS LAST) = 1
),
new_pit AS (
    SELECT day AS snapshotdate, md5(log_file_name) AS dv_hashkey_hub_account, log_file_name,
           load_ltz, log_file_row_id
    FROM dates JOIN (FROM log UNION ALL FROM inbox) ON load_ltz::DATE <= day
    WHERE log_file_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, log_file_name
                               ORDER BY load_ltz DESC, log_file_row_id DESC NULLS LAST) = 1
)
SELECT snapshotdate, dv_hashkey_hub_account, o.load_ltz AS old_load_ltz,
       o.log_file_row_id AS old_row_id, n.load_ltz, n.log_file_row_id,
       if(o.load_ltz IS NULL, 'inserted', 'updated') AS repair_action
FROM new_pit n LEFT JOIN old_pit o USING (snapshotdate, dv_hashkey_hub_account)
WHERE o.load_ltz IS DISTINCT FROM n.load_ltz OR o.log_file_row_id IS DISTINCT FROM n.log_file_row_id
