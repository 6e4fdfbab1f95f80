WITH log AS (SELECT * REPLACE (timezone('UTC', load_ltz) AS load_ltz) FROM game_logs)
SELECT md5(log_file_name) AS dv_hashkey_hub_account, * FROM log
