WITH network AS (
    SELECT DISTINCT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                               timezone('UTC', load_ltz) AS load_ltz)
    FROM sat_network WHERE load_ltz IS NOT NULL
),
login AS (
    SELECT DISTINCT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                               timezone('UTC', load_ltz) AS load_ltz)
    FROM sat_login WHERE load_ltz IS NOT NULL
),
addresses AS (
    SELECT * FROM network
    QUALIFY sequence_number = max(sequence_number) OVER (PARTITION BY dv_hashkey_hub_account, load_ltz)
),
logins AS (
    SELECT * FROM login
    QUALIFY sequence_number = max(sequence_number) OVER (PARTITION BY dv_hashkey_hub_account, load_ltz)
),
instants AS (
    SELECT dv_hashkey_hub_account, load_ltz FROM network
    UNION SELECT dv_hashkey_hub_account, load_ltz FROM login
),
changes AS (
    SELECT i.dv_hashkey_hub_account, i.load_ltz AS valid_from, ip_address, user_event, user_login
    FROM instants i
    ASOF LEFT JOIN addresses n
        ON n.dv_hashkey_hub_account = i.dv_hashkey_hub_account AND n.load_ltz <= i.load_ltz
    ASOF LEFT JOIN logins l
        ON l.dv_hashkey_hub_account = i.dv_hashkey_hub_account AND l.load_ltz <= i.load_ltz
    QUALIFY [ip_address, user_event, user_login] IS DISTINCT FROM
            lag([ip_address, user_event, user_login])
            OVER (PARTITION BY i.dv_hashkey_hub_account ORDER BY i.load_ltz)
)
SELECT dv_hashkey_hub_account, valid_from,
       lead(valid_from) OVER (PARTITION BY dv_hashkey_hub_account ORDER BY valid_from) AS valid_to,
       ip_address, user_event, user_login
FROM changes
