WITH log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
fitting AS (SELECT * FROM log WHERE coalesce(length(log_file_name), 0) <= 100),
dates AS (
    SELECT range::DATE AS day FROM range(DATE '2022-06-01', DATE '2022-06-06', INTERVAL 1 DAY)
)
SELECT day AS snapshotdate, md5(log_file_name) AS dv_hashkey_hub_account,
       row_number() OVER (PARTITION BY day, log_file_name
                          ORDER BY load_ltz, log_file_row_id NULLS FIRST) AS sequence_number,
       log_file_name, log_file_row_id, load_ltz
FROM dates JOIN fitting ON load_ltz::DATE <= day
