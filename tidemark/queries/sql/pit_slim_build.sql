WITH log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
fitting AS (SELECT * FROM log WHERE coalesce(length(log_file_name), 0) <= 100)
SELECT md5(log_file_name) AS dv_hashkey_hub_account, log_file_name, load_ltz,
       DATE '2022-06-19' AS snapshotdate
FROM fitting
