WITH inbox AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM log_inbox
),
stored AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM sat_login
),
fresh AS (
    SELECT DISTINCT md5(log_file_name) AS dv_hashkey_hub_account, log_file_name, load_ltz,
                    user_event, user_login
    FROM inbox i
    WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM stored s
        WHERE s.dv_hashkey_hub_account = md5(i.log_file_name) AND s.load_ltz = i.load_ltz
          AND s.user_event IS NOT DISTINCT FROM i.user_event
          AND s.user_login IS NOT DISTINCT FROM i.user_login)
)
SELECT dv_hashkey_hub_account,
       coalesce((SELECT max(sequence_number) FROM stored s
                 WHERE s.dv_hashkey_hub_account = f.dv_hashkey_hub_account), 0)
       + row_number() OVER (PARTITION BY dv_hashkey_hub_account
                            ORDER BY load_ltz, user_event NULLS FIRST, user_login NULLS FIRST)
           AS sequence_number,
       log_file_name, load_ltz, user_event, user_login
FROM fresh f
