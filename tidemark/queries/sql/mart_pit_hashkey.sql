WITH pit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM pit_daily
),
log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
log_copy AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs_copy
),
log_lines_once AS (
    SELECT * FROM log
    QUALIFY row_number() OVER (PARTITION BY log_file_name, log_file_row_id, load_ltz
                               ORDER BY datetime_iso8601 DESC NULLS LAST, ip_address DESC NULLS LAST) = 1
),
copy_lines_once AS (
    SELECT * FROM log_copy
    QUALIFY row_number() OVER (PARTITION BY log_file_name, log_file_row_id, load_ltz
                               ORDER BY user_event DESC NULLS LAST, user_login DESC NULLS LAST) = 1
)
SELECT p.snapshotdate, p.dv_hashkey_hub_account, p.log_file_name, p.log_file_row_id, p.load_ltz,
       l.datetime_iso8601, l.ip_address, c.user_event, c.user_login,
       l.load_ltz IS NOT NULL AS in_log, c.load_ltz IS NOT NULL AS in_copy
FROM pit p
LEFT JOIN log_lines_once l ON md5(l.log_file_name) = p.dv_hashkey_hub_account
     AND l.log_file_row_id = p.log_file_row_id AND l.load_ltz = date_trunc('second', p.load_ltz)
LEFT JOIN copy_lines_once c ON md5(c.log_file_name) = p.dv_hashkey_hub_account
     AND c.log_file_row_id = p.log_file_row_id AND c.load_ltz = date_trunc('second', p.load_ltz)
