WITH snopit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM snopit_daily
),
log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
log_copy AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs_copy
),
numbered_log AS (
    SELECT *, md5(log_file_name) AS dv_hashkey_hub_account,
           row_number() OVER (PARTITION BY log_file_name
                              ORDER BY load_ltz NULLS LAST, log_file_row_id NULLS FIRST,
                                       datetime_iso8601 NULLS FIRST, ip_address NULLS FIRST
           ) AS sequence_number
    FROM log
),
numbered_copy AS (
    SELECT *, md5(log_file_name) AS dv_hashkey_hub_account,
           row_number() OVER (PARTITION BY log_file_name
                              ORDER BY load_ltz NULLS LAST, log_file_row_id NULLS FIRST,
                                       user_event NULLS FIRST, user_login NULLS FIRST
           ) AS sequence_number
    FROM log_copy
)
SELECT s.snapshotdate, dv_hashkey_hub_account, s.log_file_name, sequence_number,
       l.log_file_row_id, l.datetime_iso8601, l.ip_address, c.user_event, c.user_login
FROM snopit s
JOIN numbered_log l USING (dv_hashkey_hub_account, sequence_number)
JOIN numbered_copy c USING (dv_hashkey_hub_account, sequence_number)
