WITH log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
)
SELECT md5(log_file_name) AS dv_hashkey_hub_account, *,
       count(*) OVER (PARTITION BY log_file_name) AS record_count
FROM log WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY log_file_name
    ORDER BY load_ltz DESC, log_file_row_id DESC NULLS LAST, datetime_iso8601 DESC NULLS LAST,
             user_event DESC NULLS LAST, user_login DESC NULLS LAST, ip_address DESC NULLS LAST) = 1
