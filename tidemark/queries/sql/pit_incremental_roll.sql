WITH log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
dates AS (SELECT unnest([DATE '2022-06-29', DATE '2022-06-30']) AS day),
active AS (
    SELECT day AS snapshotdate, md5(log_file_name) AS dv_hashkey_hub_account, log_file_name,
           load_ltz, log_file_row_id
    FROM dates JOIN log ON load_ltz::DATE <= day
    WHERE log_file_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, log_file_name
                               ORDER BY load_ltz DESC, log_file_row_id DESC NULLS LAST) = 1
)
SELECT n.*,
       CASE WHEN o.load_ltz IS NULL THEN 'new'
            WHEN o.load_ltz = n.load_ltz AND o.log_file_row_id IS NOT DISTINCT FROM n.log_file_row_id
            THEN 'carried' ELSE 'advanced' END AS pointer_change
FROM active n LEFT JOIN active o ON o.log_file_name = n.log_file_name AND o.snapshotdate < n.snapshotdate
WHERE n.snapshotdate = DATE '2022-06-30'
