WITH log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
dates AS (
    SELECT range::DATE AS day FROM range(DATE '2022-01-01', DATE '2022-07-01', INTERVAL 1 DAY)
    WHERE day = last_day(day)
)
SELECT day AS snapshotdate,
       md5(concat(strlen(log_file_name), ':', log_file_name, strlen(user_login), ':', user_login))
           AS dv_hashkey_link,
       md5(log_file_name) AS dv_hashkey_hub_account, md5(user_login) AS dv_hashkey_hub_login,
       log_file_name, user_login, load_ltz, log_file_row_id
FROM dates JOIN log ON load_ltz::DATE <= day
WHERE log_file_name IS NOT NULL AND user_login IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY day, log_file_name, user_login
                           ORDER BY load_ltz DESC, log_file_row_id DESC NULLS LAST) = 1
