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
dates AS (SELECT unnest([DATE '2022-03-31', DATE '2022-06-30']) AS day),
active_network AS (
    SELECT * FROM dates JOIN network ON load_ltz::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, dv_hashkey_hub_account
                               ORDER BY load_ltz DESC, sequence_number DESC) = 1
),
active_login AS (
    SELECT * FROM dates JOIN login ON load_ltz::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, dv_hashkey_hub_account
                               ORDER BY load_ltz DESC, sequence_number DESC) = 1
),
states AS (
    SELECT day, dv_hashkey_hub_account, ip_address, user_event, user_login
    FROM active_network n FULL JOIN active_login l USING (day, dv_hashkey_hub_account)
)
SELECT dv_hashkey_hub_account, if(o.day IS NULL, 'new', 'changed') AS state_change,
       o.ip_address AS old_ip_address, n.ip_address AS new_ip_address,
       o.user_event AS old_user_event, n.user_event AS new_user_event,
       o.user_login AS old_user_login, n.user_login AS new_user_login
FROM (FROM states WHERE day = DATE '2022-06-30') n
LEFT JOIN (FROM states WHERE day = DATE '2022-03-31') o USING (dv_hashkey_hub_account)
WHERE o.day IS NULL OR [o.ip_address, o.user_event, o.user_login]
                       IS DISTINCT FROM [n.ip_address, n.user_event, n.user_login]
