WITH log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
)
SELECT md5(log_file_name) AS dv_hashkey_hub_account, log_file_name, log_file_row_id, load_ltz,
       NULL::TIMESTAMP AS datetime_iso8601, NULL::VARCHAR AS user_event,
       NULL::VARCHAR AS user_login, NULL::VARCHAR AS ip_address, DATE '2022-06-30' AS snapshotdate
FROM log
