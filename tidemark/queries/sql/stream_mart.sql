WITH log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
log_copy AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs_copy
)
SELECT md5(log_file_name) AS dv_hashkey_hub_account, log_file_name, load_ltz, log_file_row_id,
       l.datetime_iso8601, l.ip_address, c.user_event, c.user_login
FROM log l JOIN log_copy c USING (log_file_name, load_ltz, log_file_row_id)
