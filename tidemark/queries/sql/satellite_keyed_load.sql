WITH log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
)
SELECT md5(log_file_name) AS dv_hashkey_hub_account,
       row_number() OVER (
           PARTITION BY log_file_name
           ORDER BY load_ltz NULLS LAST, log_file_row_id NULLS FIRST, datetime_iso8601 NULLS FIRST,
                    user_event NULLS FIRST, user_login NULLS FIRST, ip_address NULLS FIRST
       ) AS sequence_number,
       *
FROM log WHERE log_file_name IS NOT NULL
