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
dates AS (SELECT DATE '2022-06-15' AS day),
active_network AS (
    SELECT * FROM dates JOIN network ON load_ltz::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, dv_hashkey_hub_account
                               ORDER BY load_ltz DESC, sequence_number DESC) = 1
),
active_login AS (
    SELECT * FROM dates JOIN login ON load_ltz::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, dv_hashkey_hub_account
                               ORDER BY load_ltz DESC, sequence_number DESC) = 1
)
SELECT day AS as_of, dv_hashkey_hub_account,
       n.load_ltz AS network_load_ltz, datetime_iso8601, ip_address,
       l.load_ltz AS login_load_ltz, user_event, user_login
FROM active_network n FULL JOIN active_login l USING (day, dv_hashkey_hub_account)
