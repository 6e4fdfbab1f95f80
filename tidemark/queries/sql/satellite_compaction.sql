WITH login AS (
    SELECT DISTINCT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                               timezone('UTC', load_ltz) AS load_ltz)
    FROM sat_login WHERE load_ltz IS NOT NULL
),
ever_active AS (
    SELECT * FROM login
    QUALIFY sequence_number = max(sequence_number) OVER (PARTITION BY dv_hashkey_hub_account, load_ltz)
)
SELECT * FROM ever_active
QUALIFY [user_event, user_login] IS DISTINCT FROM
        lag([user_event, user_login]) OVER (PARTITION BY dv_hashkey_hub_account ORDER BY load_ltz)
