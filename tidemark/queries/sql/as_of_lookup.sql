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
found_network AS (
    SELECT request_id, v.*
    FROM as_of_requests r
    JOIN network v ON v.dv_hashkey_hub_account = md5(r.log_file_name)
         AND v.load_ltz <= timezone('UTC', r.as_of_ltz)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY load_ltz DESC, sequence_number DESC) = 1
),
found_login AS (
    SELECT request_id, v.*
    FROM as_of_requests r
    JOIN login v ON v.dv_hashkey_hub_account = md5(r.log_file_name)
         AND v.load_ltz <= timezone('UTC', r.as_of_ltz)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY load_ltz DESC, sequence_number DESC) = 1
)
SELECT request_id, n.load_ltz AS network_load_ltz, ip_address,
       l.load_ltz AS login_load_ltz, user_event, user_login
FROM as_of_requests
LEFT JOIN found_network n USING (request_id)
LEFT JOIN found_login l USING (request_id)
