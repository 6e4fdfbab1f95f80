WITH network AS (
    SELECT DISTINCT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                               timezone('UTC', load_ltz) AS load_ltz)
    FROM sat_network WHERE load_ltz IS NOT NULL
)
SELECT l.log_file_name, l.log_file_row_id, l.datetime_iso8601, l.ip_address,
       v.sequence_number AS network_sequence, v.ip_address AS recorded_ip_address,
       l.ip_address = v.ip_address AS same_address
FROM (SELECT *, row_number() OVER () AS line FROM game_logs) l
LEFT JOIN network v ON v.dv_hashkey_hub_account = md5(l.log_file_name)
     AND v.load_ltz <= l.datetime_iso8601
QUALIFY row_number() OVER (PARTITION BY line ORDER BY v.load_ltz DESC, v.sequence_number DESC) = 1
